"""Delivery attempts and status updates folded into message state.

The retry rule: starting from a message's stored retry count ``r``, at most
``max(1, 3 - r)`` attempts are taken in ``attempt_seq`` order, stopping after
the first success; a message already stored as ``sent`` takes none. A taken
failure adds one to the count.

Only the first few attempts of a message can be taken, so the rule is applied
to a per-message top-N (N is the largest number any message may take). Spark
plans that ``row_number() <= N`` filter as a group limit that also runs before
the shuffle, so a message with a very long attempt log sends at most N rows
per task across the network. Labels for the remaining attempts come from a
join with one summary row per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from herald.operators.messages import distinct_messages
from herald.sources.schemas import MAX_ATTEMPTS, MESSAGE_COLUMNS


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with replayed copies removed (rows sharing ``attempt_seq`` are exact copies)."""
    return attempts.distinct()


def allowed_attempts(retry_count: Column) -> Column:
    return F.greatest(F.lit(1), F.lit(MAX_ATTEMPTS) - retry_count)


def head_size(messages: DataFrame) -> int:
    """The most attempts any message may take: max(1, 3 - smallest stored count)."""
    smallest = messages.agg(F.min("retry_count")).first()[0]
    return max(1, MAX_ATTEMPTS - (smallest if smallest is not None else 0))


def taken_attempts(attempts: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the retry rule.

    Returns (head, state):

    * ``head``: the first attempts of every existing message, each with
      ``taken``, ``label``, ``status_after`` and ``retry_count_after``;
    * ``state``: one row per message with attempts: the stored state
      (``stored_status``, ``stored_retry_count``) and the state after its last
      taken attempt (``final_status``, ``final_retry_count``,
      ``last_taken_seq``; the stored state when nothing was taken).
    """
    msgs = distinct_messages(messages, ["id", "status", "retry_count"]).select(
        F.col("id").alias("outbound_message_id"),
        F.col("status").alias("stored_status"),
        F.col("retry_count").alias("stored_retry_count"),
    )
    n = head_size(messages)
    att = distinct_attempts(attempts).select("outbound_message_id", "attempt_seq", "attempted_at", "ok",
                                             "provider_message_id", "error")
    by_seq = Window.partitionBy("outbound_message_id").orderBy("attempt_seq")
    head = att.withColumn("__rn", F.row_number().over(by_seq)).where(F.col("__rn") <= n)
    head = head.join(msgs, "outbound_message_id", "inner")

    success = F.coalesce(F.col("ok"), F.lit(False))
    earlier = by_seq.rowsBetween(Window.unboundedPreceding, -1)
    success_before = F.coalesce(F.max(success.cast("int")).over(earlier), F.lit(0)) == 1
    taken = (
        (F.col("stored_status") != "sent")
        & (F.col("__rn") <= allowed_attempts(F.col("stored_retry_count")))
        & ~success_before
    )
    head = head.withColumn("taken", F.coalesce(taken, F.lit(False)))
    upto = by_seq.rowsBetween(Window.unboundedPreceding, 0)
    failures = F.sum(F.when(F.col("taken") & ~success, 1).otherwise(0)).over(upto)
    head = head.withColumn("retry_count_after", (F.col("stored_retry_count") + failures).cast("int"))
    head = head.withColumn(
        "status_after", F.when(success, F.lit("sent")).otherwise(F.lit("failed"))
    ).withColumn(
        "label",
        F.when(~F.col("taken"), F.lit("ignored"))
        .when(success, F.lit("delivered"))
        .when(F.col("retry_count_after") < MAX_ATTEMPTS, F.lit("retry"))
        .otherwise(F.lit("exhausted")),
    )
    last_taken = F.max_by(
        F.struct("attempt_seq", "status_after", "retry_count_after"),
        F.when(F.col("taken"), F.col("attempt_seq")),
    )
    state = head.groupBy("outbound_message_id").agg(
        F.first("stored_status").alias("stored_status"),
        F.first("stored_retry_count").alias("stored_retry_count"),
        last_taken.alias("__last"),
    )
    state = state.select(
        "outbound_message_id",
        "stored_status",
        "stored_retry_count",
        F.col("__last.attempt_seq").alias("last_taken_seq"),
        F.coalesce(F.col("__last.status_after"), F.col("stored_status")).alias("final_status"),
        F.coalesce(F.col("__last.retry_count_after"), F.col("stored_retry_count")).alias("final_retry_count"),
    )
    return head.drop("__rn"), state


def resolve_attempts(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Label every attempt of an existing message and give the message's state after it."""
    head, state = taken_attempts(attempts, messages)
    labelled = head.where("taken").select("outbound_message_id", "attempt_seq", "label", "status_after", "retry_count_after")
    att = distinct_attempts(attempts).select("outbound_message_id", "attempt_seq")
    rows = att.join(state, "outbound_message_id", "inner").join(
        labelled, ["outbound_message_id", "attempt_seq"], "left")
    return rows.select(
        "outbound_message_id",
        "attempt_seq",
        F.coalesce(F.col("label"), F.lit("ignored")).alias("label"),
        F.coalesce(F.col("status_after"), F.col("final_status")).alias("status_after"),
        F.coalesce(F.col("retry_count_after"), F.col("final_retry_count")).cast("int").alias("retry_count_after"),
    )


def retry_state(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Per message with at least one taken attempt: status, count, last taken seq and whether to retry."""
    _, state = taken_attempts(attempts, messages)
    return state.where(F.col("last_taken_seq").isNotNull()).select(
        "outbound_message_id",
        F.col("final_status").alias("status"),
        F.col("final_retry_count").cast("int").alias("retry_count"),
        F.col("last_taken_seq").alias("last_attempt_seq"),
        ((F.col("final_status") == "failed") & (F.col("final_retry_count") < MAX_ATTEMPTS)).alias("should_retry"),
    )


def _fold_into_messages(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace message state with per-message ``changes``; messages without changes are unchanged.

    ``changes`` has ``id`` and ``new_status``, ``new_last_error``,
    ``new_provider_message_id``, ``failures``, ``last_sent_at``,
    ``last_failed_at``, ``last_updated_at``.
    """
    m = distinct_messages(messages)
    joined = m.join(changes, "id", "left")
    has = F.col("new_updated_at").isNotNull()
    replaced = {
        "status": F.when(has, F.col("new_status")).otherwise(F.col("status")),
        "last_error": F.when(has, F.col("new_last_error")).otherwise(F.col("last_error")),
        "provider_message_id": F.when(has, F.col("new_provider_message_id")).otherwise(F.col("provider_message_id")),
        "retry_count": (F.col("retry_count") + F.coalesce(F.col("failures"), F.lit(0))).cast("int"),
        "sent_at": F.coalesce(F.col("last_sent_at"), F.col("sent_at")),
        "failed_at": F.coalesce(F.col("last_failed_at"), F.col("failed_at")),
        "updated_at": F.when(has, F.col("new_updated_at")).otherwise(F.col("updated_at")),
    }
    if "new_provider_message_id" not in changes.columns:
        del replaced["provider_message_id"]
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in MESSAGE_COLUMNS])


def apply_status_updates(updates: DataFrame, messages: DataFrame, keep_provider_id: bool = False) -> DataFrame:
    """Fold the ordered status-update log into the message table, with no state guard.

    With ``keep_provider_id``, ``provider_message_id`` stays as stored, whatever the updates hold.

    ``status``, ``last_error`` and ``provider_message_id`` take the last
    update's values (NULL included); each ``failed`` update adds one retry;
    ``sent_at``/``failed_at`` take the time of the last update of their own
    status; ``updated_at`` takes the last update's time. One partial
    aggregate per message, so a message with a long log costs one row per task.
    """
    # Rows sharing ``seq`` are exact copies.
    u = updates.select("outbound_message_id", "seq", "updated_at", "status", "last_error",
                       "provider_message_id").distinct()
    last = F.max_by(F.struct("status", "last_error", "provider_message_id", "updated_at"), "seq")
    changes = u.groupBy(F.col("outbound_message_id").alias("id")).agg(
        last.alias("__last"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.max_by("updated_at", F.when(F.col("status") == "sent", F.col("seq"))).alias("last_sent_at"),
        F.max_by("updated_at", F.when(F.col("status") == "failed", F.col("seq"))).alias("last_failed_at"),
    )
    changes = changes.select(
        "id",
        F.col("__last.status").alias("new_status"),
        F.col("__last.last_error").alias("new_last_error"),
        F.col("__last.provider_message_id").alias("new_provider_message_id"),
        F.col("__last.updated_at").alias("new_updated_at"),
        "failures",
        "last_sent_at",
        "last_failed_at",
    )
    if keep_provider_id:
        changes = changes.drop("new_provider_message_id")
    return _fold_into_messages(messages, changes)


def apply_attempt_results(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Record the taken attempts into the message table as the worker would."""
    head, _ = taken_attempts(attempts, messages)
    return record_attempts(head.where("taken"), messages)


def record_attempts(taken: DataFrame, messages: DataFrame) -> DataFrame:
    """The message table after ``taken``, attempts that were all really made and are listed once."""
    success = F.coalesce(F.col("ok"), F.lit(False))
    last = F.max_by(
        F.struct(
            F.when(success, F.lit("sent")).otherwise(F.lit("failed")).alias("status"),
            F.when(success, F.lit(None).cast("string")).otherwise(F.col("error")).alias("last_error"),
            F.when(success, F.col("provider_message_id")).alias("provider_message_id"),
            F.col("attempted_at").alias("updated_at"),
        ),
        "attempt_seq",
    )
    changes = taken.groupBy(F.col("outbound_message_id").alias("id")).agg(
        last.alias("__last"),
        F.count_if(~success).alias("failures"),
        F.max_by("attempted_at", F.when(success, F.col("attempt_seq"))).alias("last_sent_at"),
        F.max_by("attempted_at", F.when(~success, F.col("attempt_seq"))).alias("last_failed_at"),
    )
    changes = changes.select(
        "id",
        F.col("__last.status").alias("new_status"),
        F.col("__last.last_error").alias("new_last_error"),
        F.col("__last.provider_message_id").alias("new_provider_message_id"),
        F.col("__last.updated_at").alias("new_updated_at"),
        "failures",
        "last_sent_at",
        "last_failed_at",
    )
    return _fold_into_messages(messages, changes)
