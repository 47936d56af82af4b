"""The command line parses stages and settings into a pipeline configuration."""

from __future__ import annotations

import pytest

from clustermart.__main__ import parse


def test_stage_and_defaults():
    args = parse(["train", "--work-dir", "/shared/clusters/"])
    assert args.stage == "train"
    assert (args.min_k, args.max_k, args.seed, args.max_iter, args.row_cap) == (2, 8, 42, 50, None)


def test_unknown_stage_is_refused():
    with pytest.raises(SystemExit):
        parse(["serve", "--work-dir", "/shared/clusters"])
