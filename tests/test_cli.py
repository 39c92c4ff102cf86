"""The command line: argument parsing and a transform followed by an ad hoc query."""

from __future__ import annotations

from lapis.__main__ import _args_dict, main
from lapis.sources.storage import new_work_root, read_published


def test_named_arguments_are_typed():
    assert _args_dict(["y=2022", "r=0.5", "c=Côte d'Ivoire"]) == {"y": 2022, "r": 0.5, "c": "Côte d'Ivoire"}


def test_transform_then_query(spark, sf_small, capsys):
    root = new_work_root(spark, "test-cli")
    assert main(["transform", sf_small, root]) == 0
    assert "vulnerability" in capsys.readouterr().out
    assert read_published(spark, root, "vulnerability").count() > 0
    assert main(["query", root, "SELECT count(*) AS n FROM annual_totals WHERE year >= :y", "y=2020"]) == 0
    assert "|n" in capsys.readouterr().out
