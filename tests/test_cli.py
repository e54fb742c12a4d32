"""The command line runs a job and reports the tables it wrote."""

import json
import os
import tempfile

from plateau.__main__ import main
from support import data_root


def test_clean_job_from_the_command_line(spark, capsys):
    out = tempfile.mkdtemp(prefix="plateau-cli-")
    main(["clean", os.path.join(data_root(), "sf0.001"), out])
    written = json.loads(capsys.readouterr().out)
    assert set(written) == {"quarantine", "entry_history", "cleaned"}
    assert spark.read.parquet(written["cleaned"]).count() > 0
