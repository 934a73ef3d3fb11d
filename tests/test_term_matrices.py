"""Term-matrix files from the landed table and from a folder. The small matrices are made up."""

import os
import tempfile

from legiscope.operators import terms


def test_cells_pair_up_with_their_own_header(spark):
    lines = [("a", 1, "word,01,2,01"), ("a", 2, "x,1,0,2.5"), ("a", 3, "word,01,2,01"), ("a", 4, "x,0,-1,0"), ("a", 5, "x,1,1"),
             ("a", 6, "x,1,1e,1"), ("a", 7, "y,1,0,-1"), ("a", 8, ""), ("b", 1, "word,2"), ("b", 2, "x,1"), ("b", 3, "z,3"),
             ("c", 2, "x,1"), ("d", 1, "word"), ("d", 2, "x")]
    rows = spark.createDataFrame([(7, *line) for line in lines], "member_no long, file_name string, line_no int, line string")
    aligned = terms.align_with_headers(rows)
    assert sorted(tuple(r)[1:] for r in terms.matrix_counts(aligned).collect()) == [("01", "x", 3.5), ("2", "z", 3.0)]
    rejects = {(r.file_name, r.line_no): r.reason for r in aligned.where("reason IS NOT NULL").collect()}
    assert rejects == {("a", 5): "wrong_field_count", ("a", 6): "bad_cell", ("a", 8): "wrong_field_count", ("c", 2): "no_header"}
