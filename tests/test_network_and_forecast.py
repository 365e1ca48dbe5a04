"""Station importance against a dense solution, and what a forecast may learn from."""

import datetime as dt

import numpy as np
import pytest

from tripstar.operators.forecast import forecast_station_demand
from tripstar.operators.network import PASSED_ON, station_connectivity
from tripstar.plans.star import Star


def solved(pairs: list[tuple[int, int, int]]) -> dict[int, float]:
    ids = sorted({s for a, b, _ in pairs for s in (a, b)})
    trips = np.zeros((len(ids), len(ids)))
    for a, b, n in pairs:
        if a != b:
            trips[ids.index(b), ids.index(a)] += n
    out = trips.sum(0)
    moves = np.where(out > 0, trips / np.maximum(out, 1), 1 / len(ids))
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - PASSED_ON * moves, np.full(len(ids), (1 - PASSED_ON) / len(ids)))))


@pytest.mark.parametrize("pairs", [
    # A hub, a station without departures and one with round trips only.
    [(1, 2, 5), (2, 1, 3), (3, 1, 4), (1, 4, 1), (5, 5, 9), (3, 3, 2)],
    # Two stations that pass everything back and forth settle slowest.
    [(1, 2, 1), (2, 1, 1), (3, 1, 7)],
    [(1, 1, 2)],
    [],
])
def test_importance_equals_the_dense_solution(spark, pairs):
    fact = spark.createDataFrame(pairs, "start_station_id int, end_station_id int, trips long")
    want = solved(pairs) if pairs else {}
    stations = spark.createDataFrame([(s, f"Station {s}") for s in want], "station_id int, station_name string")
    rows = station_connectivity(Star(fact, None, stations, None, None)).collect()
    assert {r.station_id: r.importance for r in rows} == pytest.approx(want, rel=1e-4)
    for r in rows:
        assert r.destinations == len({b for a, b, _ in pairs if a == r.station_id != b})
        assert r.origins == len({a for a, b, _ in pairs if b == r.station_id != a})


def test_forecast_learns_only_from_the_past(spark):
    first, last = dt.date(2024, 7, 1), dt.date(2024, 7, 14)
    past = [(s, first - dt.timedelta(days=d), 1 + (d + s) % 3) for s in (1, 2) for d in range(1, 500)]
    later = [(1, first, 50), (3, first, 9), (2, last + dt.timedelta(days=1), 70)]

    def run(rows):
        df = spark.createDataFrame(rows, "station_id int, day date, starts long")
        return {(r.station_id, r.day): (r.predicted, r.actual) for r in forecast_station_demand(df, first, last).collect()}

    known, blind = run(past + later), run(past)
    assert len(known) == 2 * 14 and known.keys() == blind.keys()
    assert all(known[k][0] == pytest.approx(blind[k][0]) for k in known)
    assert known[1, first][1] == 50 and sum(actual for _, actual in known.values()) == 50
    assert sum(p for p, _ in known.values()) == pytest.approx(2 * 14 * 2, rel=0.1)


def test_forecast_without_an_earlier_year_uses_the_last_weeks(spark):
    first = dt.date(2024, 7, 1)
    rows = [(1, first - dt.timedelta(days=d), 4) for d in range(1, 92)]
    df = spark.createDataFrame(rows, "station_id int, day date, starts long")
    got = forecast_station_demand(df, first, first + dt.timedelta(days=6)).collect()
    assert [r.predicted for r in got] == pytest.approx([4.0] * 7)
