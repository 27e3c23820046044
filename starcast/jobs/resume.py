"""Score a large set of requests in checkpointed batches so that an interrupted run can resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from starcast.operators.coldstart import join_scores
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighborhood import predict_item_cf
from starcast.schemas import BUSINESS
from starcast.sources.scratch import scratch_scope
from starcast.sources.stored_table import StoredTable

_OUTPUT_SCHEMA = "seq bigint, user_id string, business_id string, prediction double, source string, run_no int"


def score_in_batches(
    output: StoredTable,
    matrix: RatingMatrix,
    requests: DataFrame,
    n_batches: int,
    stop_after: int | None = None,
) -> int:
    """Score up to ``stop_after`` pending batches, append them to ``output``, and return the number processed.

    Requests are hash-partitioned by business, so each batch computes similarity weights only for its own
    businesses. A batch's rows and its checkpoint are committed atomically. All runs against the same
    output must use the same ratings and requests.
    """
    output.create_if_absent(_OUTPUT_SCHEMA, ["seq"])
    progress = {"n_batches": n_batches, "n_done": 0, "run_no": 0} | output.notes()
    if progress["n_batches"] != n_batches:
        raise ValueError(
            f"{output.path} was begun with {progress['n_batches']} batches, not {n_batches}"
        )

    run_no = progress["run_no"] + 1
    pending_batches = range(progress["n_done"], n_batches)[:stop_after]
    if len(pending_batches) > 1 and matrix.limits.needs_communities(
        matrix.n_co_ratings / n_batches
    ):
        matrix = matrix.with_communities()
    for batch_no in pending_batches:
        batch = requests.filter(pmod(xxhash64(BUSINESS), n_batches) == batch_no)
        with scratch_scope(output.spark):
            scored = join_scores(batch, predict_item_cf(matrix, batch)).withColumn(
                "run_no", lit(run_no)
            )
            output.append(
                scored,
                notes={
                    "n_batches": n_batches,
                    "n_done": batch_no + 1,
                    "run_no": run_no,
                },
            )
    return len(pending_batches)
