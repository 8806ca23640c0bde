"""Command-line jobs run in the active session."""

import os
import tempfile

from casewise.jobs import main


def test_rebuild_and_ingest_commands(spark, sf_small):
    target = tempfile.mkdtemp(prefix="jobs-")
    assert main(["rebuild", "--source", sf_small, "--target", os.path.join(target, "reports"),
                 "--as-of", "2026-12-01 00:00:00", "--reports", "registry_card_union"]) == 0
    assert os.path.isdir(os.path.join(target, "reports", "registry_card_union"))
    assert main(["freshness", "--target", os.path.join(target, "reports"), "--reports", "registry_card_union"]) == 0
    assert main(["ingest", "--source", sf_small, "--target", os.path.join(target, "curated")]) == 0
    assert os.path.isdir(os.path.join(target, "curated", "curated", "cases"))
