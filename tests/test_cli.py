"""The command line runs a streaming job over stored tables and resumes from its checkpoint."""

import os
import tempfile
from webtally import cli
from webtally.streaming.latest import read_latest_message


def test_latest_message_once(spark, odd):
    out = tempfile.mkdtemp(prefix="cli-latest-")
    cli.run(cli.parse_args(["latest-message", "--out", out, "--input-dir", odd, "--table", "forum_messages", "--once"]))
    assert read_latest_message(spark, out).count() == 1
