"""Removal of checkpoints that a job has made and no longer reads."""

from __future__ import annotations

from pyspark.sql import DataFrame


def forget(*frames: DataFrame) -> None:
    """Delete the files behind frames that ``reliable_checkpoint`` returned in this run.

    Call it once what was made from them is itself stored; the frames can't be read afterwards.
    """
    for frame in frames:
        session = frame.sparkSession
        file = frame._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
        if file.isDefined():
            path = session._jvm.org.apache.hadoop.fs.Path(file.get())
            path.getFileSystem(session._jsc.hadoopConfiguration()).delete(path, True)
