"""Load requests and landed JSON posts, on made-up files."""

from __future__ import annotations

import pathlib

from cadence.plans import forum


def test_unreadable_lines_are_set_aside(spark, scratch_dir):
    good = [
        '{"score": 3, "post_id": "a", "title": " \\"q\\"\\n", "selftext": "", "created_utc": 0.5, "community": {"display_name": "x"}, "new": [1]}',
        ' {"post_id": "b", "score": "many"} ', "{}", '{"post_id": "first", "x": 1, "post_id": "last", "x": [2]}']
    bad = ['{"post_id": "zz', "", "7", '[{"post_id": "c"}]', '{"post_id": "d"} {"post_id": "e"}', '{"post_id": "f"},{"post_id": "g"}',
           '{"post_id": "h"}]', '{"post_id": "i"}}', " null"]
    landed = pathlib.Path(scratch_dir, "landed")
    landed.mkdir()
    (landed / "posts.json").write_text("\n".join(bad + good) + "\n", encoding="utf-8")
    for _ in range(2):
        posts = [tuple(r) for r in forum.load_json_posts(spark, str(landed), scratch_dir).collect()]
        empty = "No text"
        assert sorted(posts, key=repr) == sorted([
            ("a", ' "q"\n', empty, None, "1970-01-01 00:00:00", 3, "x"), ("b", None, empty, None, None, None, None),
            (None, None, empty, None, None, None, None), ("last", None, empty, None, None, None, None)], key=repr)
        assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/rejected").collect()) == sorted(bad)
