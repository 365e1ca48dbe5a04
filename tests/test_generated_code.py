"""The JVM compiles no method above 8000 bytes of code; larger ones run many times slower."""

import re

import pytest

from tripstar.operators.clean import clean_strict, clean_trips
from tripstar.plans import catalog
from tripstar.sources.tables import read_table

COMPILED_UP_TO = 8000


@pytest.mark.parametrize("name", ["clean_trips", "clean_strict", "event_day_lift"])
def test_generated_code_can_be_compiled(spark, sf_small, capsys, name):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the code is shown only for a final plan
    try:
        raw = read_table(spark, sf_small, "ridership")
        rows = {"clean_trips": lambda: clean_trips(raw), "clean_strict": lambda: clean_strict(raw),
                "event_day_lift": lambda: catalog.event_day_lift(spark, sf_small)}[name]()
        capsys.readouterr()
        rows.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= COMPILED_UP_TO
