"""Types and figures of extracts of unknown layout, on a made-up file."""

from __future__ import annotations

import pathlib

from cadence.sources.extracts import profile_extracts


def test_types_and_counts_of_undeclared_columns(spark, scratch_dir):
    folders = [pathlib.Path(scratch_dir, name) for name in ("mixed", "bare")]
    for folder in folders:
        folder.mkdir()
    (folders[0] / "a.csv").write_text(
        "flag,whole,number,text,day,none,big,a.b\n"
        "true,7,1.0,x,2025-03-03,,9223372036854775807,-0.0\n"
        "TRUE,007,1,X,2025-03-03,NaN,9223372036854775808,0\n"
        'False,-3,2.5e1," x",2025-03-04,,,"-Infinity"\n'
        'false,NaN,,"a, ""b""\nc",,,1, \n', encoding="utf-8")
    (folders[1] / "b.csv").write_text("only\n", encoding="utf-8")
    rows = [tuple(r) for r in profile_extracts(spark, [str(f) for f in folders]).orderBy("extract", "position").collect()]
    assert rows == [
        ("bare", 1, "only", "string", 0, 0, None),
        ("mixed", 1, "flag", "boolean", 4, 2, None),
        ("mixed", 2, "whole", "bigint", 3, 2, 11 / 3),
        ("mixed", 3, "number", "double", 3, 2, 9.0),
        ("mixed", 4, "text", "string", 4, 4, None),
        ("mixed", 5, "day", "string", 3, 2, None),
        ("mixed", 6, "none", "string", 0, 0, None),
        ("mixed", 7, "big", "double", 3, 2, (2.0**63 * 2 + 1) / 3),
        ("mixed", 8, "a.b", "string", 4, 4, None),
    ]
