"""Account state: decode observations, append history, derive latest state.

History is append-only and keyed by (pubkey, source_ref), where source_ref
tells where an observation came from: ``transaction:<signature>``,
``snapshot:<slot>`` or ``bootstrap:<slot>``.  The latest state of an account
is derived from history (greatest slot, ties by greatest source_ref), so it
never depends on arrival order.  ``max_by`` aggregates partially on the map
side, so a hot account (one key holding a large share of the rows) does not
concentrate rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsift.operators.decode import (
    account_payload_col,
    classify_accounts,
    field_columns,
    render_accounts,
    with_decoded,
)
from chainsift.operators.transactions import touched_accounts, transaction_records
from chainsift.plans.program import ObjectSpec, Programs

OBSERVATION_KEY = ["pubkey", "slot", "source_kind", "signature", "data"]
HISTORY_KEY = ["pubkey", "source_ref"]
HISTORY_COLUMNS = ["pubkey", "source_ref", "slot", "account_type", "owner", "lamports", "source_kind", "signature", "fields_json"]


def distinct_observations(raw_accounts: DataFrame) -> DataFrame:
    """Exact repeated observations count once."""
    return raw_accounts.dropDuplicates(OBSERVATION_KEY)


def owned_observations(raw_accounts: DataFrame, programs: Programs) -> DataFrame:
    return raw_accounts.where(F.col("owner").isin(programs.ids))


def with_fields_json(classified: DataFrame, programs: Programs) -> DataFrame:
    """Adds ``fields_json`` to classified observations (see
    :func:`chainsift.operators.decode.render_accounts`)."""
    return render_accounts(classified, programs)


def history_candidates(raw_tx: DataFrame, raw_accounts: DataFrame, programs: Programs,
                       kinds: tuple = ("transaction", "snapshot")) -> DataFrame:
    """Decoded program-owned observations that enter history, before the
    (pubkey, source_ref) dedupe, in one pass over the observations:

    * ``transaction`` rows: accounts a successful transaction touched, as
      observed with that signature; slot = the transaction's slot;
    * ``snapshot`` rows: program-wide snapshot observations.

    Eligibility is settled with one join before anything is decoded, so each
    observation is classified and rendered at most once."""
    touched = None
    if "transaction" in kinds:
        ok_tx = transaction_records(raw_tx).where(F.col("success")).select("signature", F.col("slot").alias("tx_slot"))
        touched = touched_accounts(raw_tx, programs.ids).select("signature", "pubkey").join(ok_tx, "signature")
    obs = eligible_observations(touched, raw_accounts, programs, "snapshot" in kinds)
    return with_fields_json(obs.where(F.col("account_type").isNotNull()), programs).select(
        *HISTORY_COLUMNS, "observed_slot", F.lower(F.hex("data")).alias("data_hex")
    )


def eligible_observations(touched: DataFrame | None, raw_accounts: DataFrame, programs: Programs,
                          snapshots: bool) -> DataFrame:
    """Program-owned observations with their ``account_type`` (null: no type
    decodes them) and provenance: those of ``touched`` accounts (signature,
    pubkey, tx_slot) and, if asked for, those of snapshots.  There is no filter
    on ``account_type`` here: Spark would move it below the join with
    ``touched`` and decode every landed observation."""
    kinds = ["transaction"] * (touched is not None) + ["snapshot"] * snapshots
    obs = raw_accounts.where(
        F.col("owner").isin(programs.ids) & ~F.col("executable") & F.col("source_kind").isin(*kinds)
    )
    if touched is not None:
        # Without snapshots an inner join does, which a small batch answers
        # without moving all landed observations.
        obs = obs.join(touched, ["signature", "pubkey"], "left" if snapshots else "inner").where(
            (F.col("source_kind") == "snapshot") | F.col("tx_slot").isNotNull()
        )
    else:
        obs = obs.withColumn("tx_slot", F.lit(None).cast("bigint"))
    classified = classify_accounts(obs, programs)
    is_tx = F.col("source_kind") == "transaction"
    return classified.withColumn("observed_slot", F.col("slot")).withColumns({
        "source_ref": F.when(is_tx, F.concat(F.lit("transaction:"), F.col("signature")))
        .otherwise(F.concat(F.lit("snapshot:"), F.col("slot").cast("string"))),
        "slot": F.when(is_tx, F.col("tx_slot")).otherwise(F.col("slot")),
        "signature": F.when(is_tx, F.col("signature")),
    })


OBSERVED = ["slot", "account_type", "owner", "lamports", "source_kind", "signature", "data"]


def standing_observations(eligible: DataFrame) -> DataFrame:
    """One decodable observation, with its data, per (pubkey, source_ref): of
    different ones the greatest by slot, then lamports, then data."""
    order = F.when(F.col("account_type").isNotNull(), F.struct("observed_slot", "lamports", "data"))
    best = eligible.groupBy(*HISTORY_KEY).agg(F.max_by(F.struct(*OBSERVED), order).alias("r"))
    return best.where(F.col("r").isNotNull()).select(*HISTORY_KEY, "r.*")


def typed_history(observations: DataFrame, obj: ObjectSpec, programs: Programs) -> DataFrame:
    """History rows of one account type, one typed column per field."""
    mine = observations.where((F.col("owner") == obj.program_id) & (F.col("account_type") == obj.name))
    decoded = with_decoded(mine.withColumn("_payload", account_payload_col()), "_payload", obj, programs)
    return decoded.select(
        "pubkey", "slot", "owner", "lamports", "source_kind", "source_ref", "signature",
        *field_columns("_dec", obj, programs),
    )


def refresh_candidates(raw_tx: DataFrame, raw_accounts: DataFrame, programs: Programs) -> DataFrame:
    """Decoded program-owned accounts touched by successful transactions, as
    observed with that signature, before the (pubkey, source_ref) dedupe."""
    return history_candidates(raw_tx, raw_accounts, programs, ("transaction",))


def snapshot_candidates(raw_accounts: DataFrame, programs: Programs) -> DataFrame:
    """Decoded program-owned snapshot observations, before dedupe."""
    return history_candidates(None, raw_accounts, programs, ("snapshot",))


def one_per_key(candidates: DataFrame) -> DataFrame:
    """One history row per (pubkey, source_ref).  Exact repeats collapse; if
    two different observations share the key, the later observation (then
    that of more lamports, then of larger data bytes) is kept, so the choice never depends on arrival."""
    cols = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY]
    picked = candidates.groupBy(*HISTORY_KEY).agg(
        F.max_by(F.struct(*cols), F.struct("observed_slot", "lamports", "data_hex")).alias("r")
    )
    return picked.select(*HISTORY_KEY, *[F.col(f"r.{c}").alias(c) for c in cols]).select(*HISTORY_COLUMNS)


def append_history(existing: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` whose (pubkey, source_ref) is not in ``existing``:
    appending the same batch twice adds nothing."""
    fresh = batch.dropDuplicates(HISTORY_KEY)
    if existing is None:
        return fresh
    return fresh.join(existing.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")


def latest_state(history: DataFrame) -> DataFrame:
    """One row per pubkey: greatest slot, ties by greatest source_ref."""
    cols = ["slot", "account_type", "owner", "lamports", "fields_json", "source_ref"]
    best = history.groupBy("pubkey").agg(F.max_by(F.struct(*cols), F.struct("slot", "source_ref")).alias("r"))
    return best.select("pubkey", *[F.col(f"r.{c}").alias(c) for c in cols])


def merge_latest(previous: DataFrame | None, batch_history: DataFrame) -> DataFrame:
    """Incremental latest state: previous latest rows plus a batch of new
    history rows, reduced again by (slot, source_ref)."""
    cols = ["pubkey", "slot", "account_type", "owner", "lamports", "fields_json", "source_ref"]
    rows = batch_history.select(*cols)
    if previous is not None:
        rows = previous.select(*cols).unionByName(rows)
    return latest_state(rows)


def bootstrap_history(latest: DataFrame, history: DataFrame) -> DataFrame:
    """Seed an empty history from latest rows, once.

    Emits one ``bootstrap:<slot>`` row per latest row only when history is
    empty; the emptiness test is a one-row aggregate broadcast and joined on
    a constant key, so nothing is collected to the driver."""
    history_rows = history.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0).withColumn("_k", F.lit(1))
    seeded = latest.withColumn("_k", F.lit(1)).join(F.broadcast(history_rows), "_k")
    return seeded.select(
        "pubkey",
        F.concat(F.lit("bootstrap:"), F.col("slot").cast("string")).alias("source_ref"),
        "slot", "account_type", "owner", "lamports", F.lit("bootstrap").alias("source_kind"),
        F.lit(None).cast("string").alias("signature"), "fields_json",
        F.col("last_updated").alias("captured_at"),
    )


def history_from_raw(raw_tx: DataFrame, raw_accounts: DataFrame, programs: Programs) -> DataFrame:
    """Full history built from landed data: refresh rows of successful
    transactions plus snapshot rows, one per (pubkey, source_ref)."""
    return one_per_key(history_candidates(raw_tx, raw_accounts, programs))


def unions(frames: list) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
