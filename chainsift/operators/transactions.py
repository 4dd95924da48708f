"""Transaction-level operators: records, account keys, instruction flattening
and discriminator routing.

All of them are narrow (per-row) transformations of the landed nested
transactions: arrays are walked with Spark's higher-order functions and
exploded once.  Landed copies of a signature are identical, so each job
first projects the few columns it needs (nested schema pruning reads only
those leaves) and then removes copies with ``distinct()`` on that small
projection: the one shuffle carries small rows, runs as a hash aggregate,
and filters on its columns still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainsift.functions.base58 import b58decode
from chainsift.plans.program import Programs

INNER_GROUP_STRIDE = 1000


def block_time_col(blocktime: Column) -> Column:
    """Epoch seconds to a UTC timestamp; null and 0 mean unknown."""
    return F.when(blocktime.isNull() | (blocktime == 0), F.lit(None).cast("timestamp")).otherwise(
        F.timestamp_seconds(blocktime)
    )


def success_col() -> Column:
    """A transaction succeeded when it has ``meta`` and ``meta.err`` is null."""
    return F.col("meta").isNotNull() & F.col("meta.err").isNull()


def transaction_records(raw: DataFrame) -> DataFrame:
    """(signature, slot, block_time, success, err) per distinct signature."""
    return raw.select(
        "signature",
        "slot",
        block_time_col(F.col("blockTime")).alias("block_time"),
        success_col().alias("success"),
        F.col("meta.err").alias("err"),
    ).distinct()


def resolved_keys_col() -> Column:
    """Account keys as plain base58 text: JSON object elements give their
    ``pubkey`` member, plain keys stay exactly as written."""
    return F.transform(
        F.col("transaction.message.accountKeys"),
        lambda k: F.when(k.startswith("{"), F.get_json_object(k, "$.pubkey")).otherwise(k),
    )


def account_keys(raw: DataFrame) -> DataFrame:
    """(signature, position, pubkey, is_fee_payer) per distinct signature."""
    return raw.select("signature", F.posexplode(resolved_keys_col()).alias("position", "pubkey")).select(
        "signature", F.col("position").cast("int").alias("position"), "pubkey",
        (F.col("position") == 0).alias("is_fee_payer"),
    ).distinct()


def _resolve_accounts(accounts: Column, keys: Column) -> Column:
    """Instruction accounts: text of at most three digits is a position into
    the resolved keys, anything else is the key itself."""
    return F.transform(
        accounts,
        lambda a: F.when(a.rlike(r"\A[0-9]{1,3}\z"), F.get(keys, a.cast("int"))).otherwise(a),
    )


def _program_of(ix: Column, keys: Column) -> Column:
    return F.coalesce(ix["programId"], F.get(keys, ix["programIdIndex"]))


def flatten_instructions(raw: DataFrame, program_ids: list | None, dedupe: bool = True) -> DataFrame:
    """Top-level and inner instructions of every distinct transaction.

    Top-level instruction ``i`` keeps index ``i`` (position in the full list);
    inner instruction ``j`` of group ``g`` gets ``n + g*1000 + j`` with ``n``
    the number of top-level instructions.  Both kinds are gathered into one
    array per transaction and exploded once.  With ``program_ids`` given,
    only instructions of those programs are kept.  ``dedupe=False`` keeps
    every landed copy (for key-uniqueness checks).
    """
    rows = with_instruction_parts(raw, "signature", "slot", "blockTime").select(
        "signature", "slot", "blockTime", F.explode(instructions_col(program_ids)).alias("e")
    ).select("signature", "slot", "blockTime", "e.*")
    return rows.distinct() if dedupe else rows


def with_instruction_parts(raw: DataFrame, *columns) -> DataFrame:
    """``columns`` of the landed transactions, with what
    :func:`instructions_col` reads: keys, top-level and inner instructions."""
    return raw.select(
        *columns,
        F.col("transaction.message.instructions").alias("_top"),
        F.col("meta.innerInstructions").alias("_inner"),
        resolved_keys_col().alias("_keys"),
    )


def instructions_col(program_ids: list | None) -> Column:
    """Array of all instructions of a transaction (see :func:`flatten_instructions`)."""
    keys = F.col("_keys")
    n_top = F.coalesce(F.size(F.col("_top")), F.lit(0))
    n_top = F.when(n_top < 0, F.lit(0)).otherwise(n_top)

    def entry(ix: Column, index: Column, is_inner: bool, group: Column | None, j: Column | None) -> Column:
        return F.struct(
            index.cast("int").alias("instruction_index"),
            _program_of(ix, keys).alias("program_id"),
            F.lit(is_inner).alias("is_inner"),
            (group if group is not None else F.lit(None)).cast("int").alias("inner_group"),
            (j if j is not None else F.lit(None)).cast("int").alias("inner_position"),
            _resolve_accounts(ix["accounts"], keys).alias("accounts"),
            ix["data"].alias("data"),
        )

    top = F.transform(F.coalesce(F.col("_top"), F.array()), lambda ix, i: entry(ix, i, False, None, None))
    inner = F.flatten(
        F.transform(
            F.coalesce(F.col("_inner"), F.array()),
            lambda g: F.transform(
                F.coalesce(g["instructions"], F.array()),
                lambda ix, j: entry(ix, n_top + g["index"] * F.lit(INNER_GROUP_STRIDE) + j, True, g["index"], j),
            ),
        )
    )
    every = F.concat(top, inner)
    if program_ids is not None:
        wanted = F.array(*[F.lit(p) for p in program_ids])
        every = F.filter(every, lambda e: F.array_contains(wanted, e["program_id"]))
    return every


def data_bytes(data: Column) -> Column:
    """Instruction bytes: base58 text, or a JSON byte list text ``[12,250,...]``."""
    as_list = F.from_json(data, "array<int>")
    in_range = F.forall(as_list, lambda x: x.isNotNull() & (x >= 0) & (x <= 255))
    from_list = F.unhex(F.array_join(F.transform(as_list, lambda x: F.lpad(F.hex(x), 2, "0")), ""))
    is_list = F.ltrim(data).startswith("[")
    return F.when(data.isNull(), F.lit(None).cast("binary")).when(
        is_list, F.when(as_list.isNotNull() & in_range, from_list)
    ).otherwise(b58decode(data))


def discriminator_hex(blob: Column) -> Column:
    return F.when(F.length(blob) >= 8, F.lower(F.hex(F.substring(blob, 1, 8))))


def routing_map(programs: Programs, kind: str) -> Column:
    """Literal map ``program_id:discriminator -> object name``.

    The map is built from the catalogue, whose size is fixed by the
    definitions (not by the data), so routing is a per-row lookup with no
    join and no shuffle.
    """
    pairs = []
    seen = set()
    for o in programs.objects(kind):
        key = f"{o.program_id}:{o.discriminator}"
        if key in seen:
            continue  # the first object in definition order wins
        seen.add(key)
        pairs.extend([F.lit(key), F.lit(o.name)])
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*pairs)


def route_instructions(flat: DataFrame, programs: Programs) -> DataFrame:
    """Flattened instructions with their bytes, discriminator, routed name and
    reject reason (``no_data``, ``bad_encoding``, ``short_payload``,
    ``unknown_discriminator``; null when routed)."""
    rmap = routing_map(programs, "instruction")
    with_bytes = flat.withColumn("_bytes", data_bytes(F.col("data")))
    disc = discriminator_hex(F.col("_bytes"))
    name = F.try_element_at(rmap, F.concat(F.col("program_id"), F.lit(":"), disc))
    return with_bytes.select(
        "*",
        disc.alias("discriminator"),
        name.alias("instruction"),
        F.when(F.length("_bytes") >= 8, F.expr("substring(_bytes, 9)")).alias("payload"),
    ).withColumn(
        "reason",
        F.when(F.col("data").isNull(), F.lit("no_data"))
        .when(F.col("_bytes").isNull(), F.lit("bad_encoding"))
        .when(F.length("_bytes") < 8, F.lit("short_payload"))
        .when(F.col("instruction").isNull(), F.lit("unknown_discriminator")),
    )


def touched_accounts(raw: DataFrame, exclude_ids: list) -> DataFrame:
    """Distinct keys per transaction in first-seen order, with the indexed
    programs' own ids removed: (signature, pubkey, first_position).

    The first occurrence of each key is found inside the transaction's own
    key array (a transaction lists at most a few hundred keys), so no shuffle
    on (signature, pubkey) is needed.
    """
    return raw.select("signature", F.explode(touched_col(resolved_keys_col(), exclude_ids)).alias("e")).select(
        "signature", F.col("e.pubkey").alias("pubkey"), F.col("e.position").cast("int").alias("first_position")
    ).distinct()


def touched_col(keys: Column, exclude_ids: list) -> Column:
    """Array of the distinct keys (``pubkey``, ``position``) of one transaction."""
    excluded = F.array(*[F.lit(p) for p in exclude_ids]) if exclude_ids else F.array().cast("array<string>")
    kept = F.filter(F.array_distinct(keys), lambda k: k.isNull() | ~F.array_contains(excluded, k))
    # array_position finds no nulls.
    first_null = F.array_position(F.transform(keys, lambda k: k.isNull()), F.lit(True))
    return F.transform(kept, lambda k: F.struct(
        k.alias("pubkey"), (F.coalesce(F.array_position(keys, k), first_null) - 1).cast("int").alias("position")))
