"""The shared work folder."""

from __future__ import annotations

from scriptorium.session import new_output_dir, shared_root


def test_output_folders_live_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_output_dir(spark, "sheet"), new_output_dir(spark, "sheet")
    assert a.startswith(root + "/sheet-") and b.startswith(root + "/sheet-") and a != b
