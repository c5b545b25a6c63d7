"""CSV cell splitting equals a character-by-character splitter on generated lines."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.landed import split_cells
from tradeloom.functions.text import csv_cells, drop_trailing_cr

plain = st.text(alphabet="ab 1.\t", max_size=4)
quoted = st.text(alphabet='ab ,"1', max_size=5).map(lambda s: '"' + s.replace('"', '""') + '"')
cells = st.lists(st.one_of(plain, quoted), min_size=1, max_size=6)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(cells, st.booleans()), min_size=1, max_size=20))
def test_csv_cells_match_brute_force(spark, rows):
    lines = [",".join(c) + ("\r" if cr else "") for c, cr in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["cells"] for r in df.select("i", csv_cells(drop_trailing_cr("line")).alias("cells")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == split_cells(line[:-1] if line.endswith("\r") else line), line
