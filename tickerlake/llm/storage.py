"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_dir


def written(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and read them again from the shared checkpoint folder.

    Later jobs neither repeat the work nor depend on the executors that did it.
    The folder is that of the session, or ``spark.checkpoint.dir``; one of them must
    be set.
    """
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        folder = checkpoint_dir(rows.sparkSession)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return rows.checkpoint(eager=True)


# Identifiers that may be sent to every executor.
LARGEST_BROADCAST = 200_000


def without(docs: DataFrame, gone: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose identifier ``gone`` lists, with all their columns.

    A short list goes to the documents, which then stay where they are; a longer one
    meets them in a shuffle. Rows without an identifier stay.
    """
    gone = written(gone.select(id_column).distinct())
    few = gone.count() <= LARGEST_BROADCAST
    return docs.join(F.broadcast(gone) if few else gone, id_column, "left_anti")
