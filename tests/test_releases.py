"""A release is shown by all views or by none, wherever its run stops."""

from __future__ import annotations

import pytest

from areastat.plans import publish


def test_views_switch_together_wherever_a_run_stops(spark, scratch, monkeypatch):
    root = f"{scratch}/releases"

    def tables(release):
        return {name: spark.createDataFrame([(release, name)], "number long, `a name` string") for name in ("one", "two", "three")}

    def shown():
        return [spark.table(f"switched_{name}").select("number").first()[0] for name in ("one", "two", "three")]

    publish.release_tables(spark, root, tables(1), "switched")
    assert shown() == [1, 1, 1]
    steps = ("write_table", "commit_release", "newest_release_view")
    real = {name: getattr(publish, name) for name in steps}
    stopped, current = 0, 1
    while True:
        calls = {"left": stopped}

        def stopping(step):
            def run(*args, **more):
                if not calls["left"]:
                    raise InterruptedError
                calls["left"] -= 1
                return real[step](*args, **more)
            return run

        for name in steps:
            monkeypatch.setattr(publish, name, stopping(name))
        try:
            publish.release_tables(spark, root, tables(current + 1), "switched")
        except InterruptedError:
            now = shown()
            assert now in ([current] * 3, [current + 1] * 3)
            current = now[0]
            stopped += 1
            continue
        break
    assert stopped == 3 * 2 + 1 + 3 and shown() == [current + 1] * 3
    monkeypatch.undo()
    # Other columns get a folder of their own, so the view still reads.
    other = {"one": spark.createDataFrame([("x",)], "label string")}
    publish.release_tables(spark, root, other, "switched")
    assert spark.table("switched_one").collect() == [("x",)] and publish.read_published(spark, root, "one").columns == ["label"]
    with pytest.raises(KeyError):
        publish.read_published(spark, root, "two")
