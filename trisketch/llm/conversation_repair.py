"""Repair conversation structure with minimum-cost edits and record an audit trail of every edit.

Conversations are processed in blocks to bound task memory. Most fit in a single block and need one shuffle. Longer
ones are globally sorted and split into blocks. Each block computes the transition cost between every pair of grammar
states, and a shortest path over these costs determines the states at the block boundaries. All blocks can then be
edited independently. Message text stays in the JVM while the edits are computed.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trisketch.llm import repair_rules
from trisketch.llm.repair_rules import (
    CLOSING_KIND,
    DELETE,
    INSERT,
    BlockEditor,
    RepairRules,
)
from trisketch.operators.combine import union_by_name
from trisketch.operators.skew import SkewAwareLookup
from trisketch.validation import require_positive
from trisketch.workspace import materialize

BLOCK_BYTES = 1 << 20
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# Fixed overhead added to each message's size, which caps the number of short messages per block.
_MESSAGE_OVERHEAD_BYTES = 256
_MESSAGE_SIZE_SQL = (
    f"bigint(octet_length(role)) + octet_length(text) + {_MESSAGE_OVERHEAD_BYTES}"
)
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SUMMARY_BATCH_SIZE = 2000


def compute_repair_edits(
    turns: DataFrame, rules: RepairRules = RepairRules(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the minimum-cost edits that make each conversation in ``conv_id, turn, role, text`` well formed.

    Returns one row per edit: ``conv_id``, a zero-based ``step``, ``edit`` (D, I, K or R for delete, insert, keep or
    change role), the message's ``turn`` and ``old_role`` (null for inserts), its ``role`` and ``text``, its first
    ``fault`` and the ``cost``. A message is ``blank`` if it is all whitespace, a ``duplicate`` if the same role and
    text appeared earlier, and ``truncated`` unless it ends in one of ``.!?``. Blank and duplicate messages are always
    deleted, and inserted messages are empty. Cost ties are broken by the lexicographically smallest edit sequence.

    Messages are ordered by turn (nulls first), then by role and text. A null role or text is treated as empty, and all
    rows with a null ``conv_id`` form one conversation. Empty input gives empty output. Other columns are ignored.
    ``block_bytes`` controls task size and does not affect the result.
    """
    require_positive(block_bytes=block_bytes)
    editor = BlockEditor(rules)
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    messages = turns.select(
        "conv_id", "turn", *filled_cols, F.struct("conv_id").alias("conversation")
    )
    sizes = messages.groupBy("conversation").agg(
        F.count("*").alias("count"), F.expr(f"sum({_MESSAGE_SIZE_SQL}) AS size")
    )
    oversized_lookup = SkewAwareLookup(
        sizes.where(F.col("size") > block_bytes), ["conversation"], "count"
    )
    if not oversized_lookup.stored.size:
        return _edit(_build_single_blocks(messages, rules), editor)
    with_size = oversized_lookup.attach(messages, ["conversation"], size="size")
    split_blocks = _resolve_boundary_states(
        _split_into_blocks(with_size.where("size IS NOT NULL"), rules, block_bytes),
        editor,
    )
    return _edit(
        _build_single_blocks(with_size.where("size IS NULL"), rules), editor
    ).union(_edit(split_blocks, editor))


def repair_conversations(
    turns: DataFrame, rules: RepairRules = RepairRules()
) -> DataFrame:
    """Apply ``compute_repair_edits`` and return ``conv_id, step, role, text``, where ``step`` gives the message order."""
    return (
        compute_repair_edits(turns, rules)
        .where(F.col("edit") != DELETE)
        .select("conv_id", "step", "role", "text")
    )


def summarize_repairs(
    edits: DataFrame, rules: RepairRules = RepairRules()
) -> DataFrame:
    """Summarize the output of ``compute_repair_edits`` as one row of faults and edits per conversation.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count faults; and ``illegal``
    counts invalid role transitions between adjacent messages. ``cost`` is the total cost and ``audit`` the concatenated
    edit codes. ``repaired_sha256`` hashes the remaining ``role:text`` lines. Hashing is sequential, so each
    conversation is streamed through a single task, which buffers only its audit string.
    """
    summary_fields = [
        *(f"{name} BIGINT" for name in COUNT_COLUMNS),
        "audit STRING",
        "repaired_sha256 STRING",
    ]
    schema = StructType(
        [edits.schema["conv_id"], *StructType.fromDDL(", ".join(summary_fields))]
    )
    return (
        edits.repartition("conv_id")
        .sortWithinPartitions("conv_id", "step")
        .select("conv_id", "edit", "turn", "old_role", "role", "text", "fault", "cost")
        .mapInArrow(
            partial(
                _summarize_batches,
                legal=rules.legal_neighbors(),
                schema=to_arrow_schema(schema),
            ),
            schema,
        )
    )


def _build_single_blocks(messages: DataFrame, rules: RepairRules) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    blocks = (
        messages.repartition("conv_id")
        .withColumn("is_repeat", is_duplicate)
        .groupBy("conv_id")
        .agg(_collect_messages(rules))
    )
    kinds = F.array_append("messages.kind", CLOSING_KIND)
    return blocks.withColumns(
        {
            "kinds": kinds,
            **dict.fromkeys(("entry", "exit", "first_step"), F.lit(0).cast("long")),
        }
    )


def _split_into_blocks(
    messages: DataFrame, rules: RepairRules, block_bytes: int
) -> DataFrame:
    """Split conversations into ``conv_id, block, messages``. Unique row IDs keep duplicates from skewing the sort."""
    with_row_id = materialize(
        messages.withColumn("copy", F.monotonically_increasing_id())
    )
    sorted_messages = materialize(
        with_row_id.orderBy("conv_id", "turn", "role", "text", "copy")
        .withColumn("place", F.monotonically_increasing_id())
        .withColumn(
            "message", F.struct("conv_id", "role", F.sha2("text", 256).alias("digest"))
        )
    )
    occurrences = sorted_messages.groupBy("message").agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    cumulative_size = F.sum(F.expr(_MESSAGE_SIZE_SQL)).over(
        Window.partitionBy("conv_id", "stretch").orderBy("place")
    )
    return materialize(
        SkewAwareLookup(occurrences.where("count > 1"), ["message"], "count")
        .attach(sorted_messages, ["message"], first="first")
        .withColumn("is_repeat", F.expr("coalesce(place > first, false)"))
        .withColumn(
            "stretch", F.expr(f"place DIV {1 + block_bytes // _MESSAGE_OVERHEAD_BYTES}")
        )
        .withColumn("part", F.floor(cumulative_size / block_bytes))
        .groupBy("conv_id", "stretch", "part")
        .agg(F.min("place").alias("block"), _collect_messages(rules))
        .drop("stretch", "part")
    )


def _collect_messages(rules: RepairRules) -> Column:
    """Aggregate a block into a sorted ``messages`` array, adding ``fault`` and ``kind`` to each message."""
    fault = (
        F.when(~F.col("text").rlike(f"[^{_WHITESPACE_CHARS}]"), "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{_WHITESPACE_CHARS}]*+\z"), "truncated")
    )

    def with_kind(message: Column) -> Column:
        role_idx = F.array_position(
            F.lit([role[0] for role in rules.roles]), F.substring(message["role"], 1, 1)
        )
        condition = F.when(
            message["fault"] == "truncated", repair_rules.TRUNCATED
        ).otherwise(repair_rules.UNUSABLE)
        kind = role_idx * len(repair_rules.CONDITIONS) + F.nvl2(
            message["fault"], condition, F.lit(repair_rules.SOUND)
        )
        return message.withField("kind", kind.cast("int"))

    sorted_messages = F.sort_array(
        F.collect_list(
            F.struct("turn", "role", "text", "is_repeat", fault.alias("fault"))
        )
    )
    return F.transform(sorted_messages, with_kind).alias("messages")


def _resolve_boundary_states(blocks: DataFrame, editor: BlockEditor) -> DataFrame:
    """Append an empty closing block to each long conversation and resolve every block's entry and exit states."""

    def resolve_states(block_costs: pa.Table) -> pa.Table:
        block_costs = block_costs.sort_by(
            [("block", "ascending"), ("closes", "ascending")]
        )
        return pa.table(
            {
                "block": block_costs["block"],
                "closes": block_costs["closes"],
                **editor.route(block_costs["crossings"]),
            }
        )

    closing_blocks = blocks.groupBy("conv_id").agg(
        F.max("block").alias("block"), F.lit([CLOSING_KIND]).alias("kinds")
    )
    blocks = union_by_name(
        [blocks.selectExpr("*", "messages.kind AS kinds"), closing_blocks]
    )
    blocks = blocks.withColumn("closes", F.isnull("messages"))
    transitions = F.arrow_udf(
        lambda kinds: editor.crossings(kinds), repair_rules.CROSSINGS_SCHEMA
    )("kinds")
    block_costs = blocks.select(
        "conv_id", "block", "closes", transitions.alias("crossings")
    )
    states_schema = (
        "block BIGINT, closes BOOLEAN, entry BIGINT, exit BIGINT, first_step BIGINT"
    )
    return blocks.join(
        block_costs.groupBy("conv_id").applyInArrow(resolve_states, states_schema),
        ["block", "closes"],
    )


def _edit(blocks: DataFrame, editor: BlockEditor) -> DataFrame:
    edits_udf = F.arrow_udf(
        lambda kinds, entries, exits: editor.edits(kinds, entries, exits),
        repair_rules.EDITS_SCHEMA,
    )
    with_messages_sql = "transform(edits, change -> struct(change, get(messages, change.message) AS message))"
    return (
        blocks.withColumn("edits", edits_udf("kinds", "entry", "exit"))
        .selectExpr(
            "conv_id", "first_step", f"posexplode({with_messages_sql}) AS (step, found)"
        )
        .selectExpr(
            "conv_id",
            "first_step + step AS step",
            "found.change.edit",
            "found.message.turn",
            "found.message.role AS old_role",
            "coalesce(found.change.role, found.message.role) AS role",
            "coalesce(found.message.text, '') AS text",
            "found.message.fault",
            "found.change.cost",
        )
    )


def _summarize_batches(
    batches: Iterable[pa.RecordBatch], legal: set[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    edits = (edit for batch in batches for edit in zip(*batch.to_pydict().values()))
    summaries = (
        {"conv_id": conv_id, **_summarize_conversation(group, legal)}
        for conv_id, group in groupby(edits, itemgetter(0))
    )
    for summary_batch in batched(summaries, _SUMMARY_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(summary_batch, schema)


def _summarize_conversation(
    edits: Iterable[tuple], legal: set[str]
) -> dict[str, int | str]:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = None
    prev_role_initial = None
    separator = ""
    for _, edit, turn, old_role, role, text, fault, cost in edits:
        audit.append(ord(edit))
        counts[fault] += 1
        counts["cost"] += cost
        if edit != DELETE:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
        if edit != INSERT:
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            counts["illegal"] += (
                prev_role_initial is not None
                and prev_role_initial + old_role[:1] not in legal
            )
            prev_turn, prev_role_initial = turn, old_role[:1]
    return {
        **{name: counts[name] for name in COUNT_COLUMNS},
        "audit": audit.decode(),
        "repaired_sha256": digest.hexdigest(),
    }
