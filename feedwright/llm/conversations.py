"""Detect faults in conversations and repair their structure with minimum-cost edits.

Spark sorts the turns, flags their faults, and groups them into bounded-size *sections*. Python receives
one terminal character per row, which ``repair_grammar`` parses. Most conversations fit in one section and
are shuffled once. Long ones are distributed: their sections are parsed independently, the parse cells are
merged by cost in a tree reduction with bounded fan-in, and each section then applies its own edits.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedwright.functions.text import byte_length, fingerprint
from feedwright.llm.columns import BlockFunction, sanitize_text, with_block_columns
from feedwright.llm.repair_grammar import (
    MUST_DELETE,
    VALID_TRANSITIONS,
    OTHER_ROLE,
    Cell,
    EditCosts,
    RepairParser,
    best_start_symbol,
    merge_cells,
)
from feedwright.operators.scan import max_before, with_running_aggregates, sum_before
from feedwright.operators.spread import explode_range, lookup_join
from feedwright.storage import materialize

FAULT_TYPES = ("gaps", "blank", "duplicate", "truncated", "illegal")

_SECTION_KEYS = ["conv_id", "section"]
_OPTIONS_SCHEMA = (
    "options ARRAY<STRUCT<stretch: STRING, cost: BIGINT, rank: INT, audit: STRING>>"
)
_MERGED_OPTIONS_SCHEMA = (
    "conv_id BIGINT, section BIGINT, best INT, "
    "options ARRAY<STRUCT<stretch: STRING, cost: BIGINT, rank: INT, n_turns: BIGINT, ends_inserted: BOOLEAN>>, "
    "picks ARRAY<ARRAY<STRUCT<section: BIGINT, choice: INT, n_before: BIGINT>>>"
)
_WHITESPACE = " \t\n\x0b\x0c\r"
_BYTES_PER_PLACE = 4_096
_TIEBREAK_CHARS = 64


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, section_rows: int = 1_024
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows and return one row per section of each conversation.

    The output has ``conv_id``, ``section``, ``is_whole``, a count for each of ``FAULT_TYPES``, the edit
    ``cost``, the edit script ``audit``, and the repaired ``messages``. ``repair_report`` and ``repaired_turns``
    convert it to one row per conversation or per turn. A section has at most ``section_rows`` rows, with a
    long text counting as several; the section size never affects the repair.

    Rows are ordered by ``turn``, nulls first, with ties broken by role, the text's first 64 characters and its
    digest. Only a row's first fault is counted: *blank*, *duplicate* (same role and text as an earlier row),
    or *truncated* (not ending in one of ``.!?``). Blank and duplicate rows must be deleted. *Gaps* counts
    missing turn numbers, and *illegal* counts invalid role transitions between adjacent rows. Roles are matched
    on their first character. Ties between minimum-cost repairs go to the lexicographically smallest ``audit``.

    A null role or text is treated as empty, and a repeated row as a duplicate. Rows without an integer
    ``conv_id`` are dropped, and extra columns are ignored. Empty input produces empty output.
    """
    rows = _extract_turn_metadata(turns)
    size_flags = rows.groupBy("conv_id").agg(
        (F.sum("n_places") > section_rows).alias("is_long")
    )
    long_conversations = materialize(size_flags.where("is_long"))
    if long_conversations.isEmpty():
        return _repair_whole_conversations(rows, costs)
    flagged = lookup_join(rows, long_conversations, ["conv_id"])
    repaired_long = _repair_in_sections(flagged.where("is_long"), costs, section_rows)
    return _repair_whole_conversations(
        flagged.where("is_long IS NULL"), costs
    ).unionByName(repaired_long)


def repair_report(sections: DataFrame) -> DataFrame:
    """Return each conversation's ``FAULT_TYPES`` counts and the ``cost`` and ``audit`` of its repair."""
    totals = (F.try_sum(name).alias(name) for name in (*FAULT_TYPES, "cost"))
    return sections.groupBy("conv_id").agg(
        *totals, _concat_in_order("section", F.col("audit")).alias("audit")
    )


def repaired_turns(sections: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``(conv_id, turn, role, text)``, numbered consecutively from 0.

    ``edit`` is K (kept), R (role changed) or I (inserted), and ``source_turn`` is the original turn number.
    """
    turns = sections.select(
        "conv_id", "first_turn", F.posexplode("messages").alias("place", "message")
    )
    return turns.select(
        "conv_id", (F.col("first_turn") + F.col("place")).alias("turn"), "message.*"
    )


def _extract_turn_metadata(turns: DataFrame) -> DataFrame:
    """Return each row's text alongside a compact ``facts`` struct used for sorting and fault detection."""
    rows = turns.select(
        F.col("conv_id").try_cast("long"),
        F.col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    prefix = F.left("text", F.lit(_TIEBREAK_CHARS))
    digest = fingerprint("text")
    return rows.dropna(subset="conv_id").select(
        "conv_id",
        F.struct(
            "turn",
            "role",
            prefix.alias("lead"),
            digest.alias("digest"),
            last_char.alias("last"),
        ).alias("facts"),
        (1 + F.floor(byte_length("text") / _BYTES_PER_PLACE)).alias("n_places"),
        "text",
    )


def _repair_whole_conversations(rows: DataFrame, costs: EditCosts) -> DataFrame:
    conversation_window = Window.partitionBy("conv_id")
    content_key = F.struct("facts.role", "facts.digest")
    turn_window = conversation_window.orderBy("facts")
    positioned = rows.withColumns(
        {
            "section": F.lit(0).cast("long"),
            "place": F.row_number().over(turn_window),
            "before": F.lag(F.struct("facts.turn", "facts.role")).over(turn_window),
            "is_repeat": content_key.eqNullSafe(
                F.lag(content_key).over(
                    conversation_window.orderBy(content_key, "facts")
                )
            ),
        }
    )
    parsed = _parse_sections(_aggregate_sections(positioned), costs, is_whole=True)
    selected = parsed.withColumns(
        {"repair": F.col("options")[0], "first_turn": F.lit(0).cast("long")}
    )
    return _apply_repairs(selected, is_whole=True)


def _repair_in_sections(
    rows: DataFrame, costs: EditCosts, section_rows: int
) -> DataFrame:
    """Repair long conversations by section, sorting only metadata and joining each text to its first occurrence."""
    copy_counts = rows.groupBy("conv_id", "facts", "n_places").agg(
        F.count("*").alias("n_copies")
    )
    numbered = explode_range(
        materialize(copy_counts).withColumn("first", F.lit(1)),
        "first",
        "n_copies",
        "copy",
    )
    aggregates = {
        "place": sum_before("n_places"),
        "before": max_before(F.struct("facts.turn", "facts.role")),
    }
    positioned = with_running_aggregates(
        numbered, ["conv_id"], ["facts", "copy"], **aggregates
    )
    positioned = materialize(
        positioned.select(
            "conv_id", "place", "before", "facts", "facts.role", "facts.digest"
        )
    )

    content_keys = ["conv_id", "role", "digest"]
    first_occurrences = positioned.groupBy(*content_keys).agg(
        F.min(F.struct("place", "before", "facts")).alias("first")
    )
    first_occurrences = first_occurrences.select(*content_keys, "first.*").hint("merge")
    texts = rows.select("conv_id", "facts.role", "facts.digest", "text").dropDuplicates(
        content_keys
    )
    originals = first_occurrences.join(texts, content_keys).withColumn(
        "is_repeat", F.lit(False)
    )
    duplicates = positioned.join(
        first_occurrences, ["conv_id", "place"], "left_anti"
    ).withColumn("is_repeat", F.lit(True))
    flagged = originals.unionByName(duplicates, allowMissingColumns=True)
    sections = _aggregate_sections(
        flagged.withColumn("section", F.expr(f"place div {section_rows}"))
    )
    parsed = materialize(_parse_sections(sections, costs, is_whole=False))

    def summarize_option(option: Column) -> Column:
        n_turns = F.length(F.replace(option.audit, F.lit("D")))
        summary = option.withField("n_turns", n_turns).withField(
            "ends_inserted", option.audit.endswith("I")
        )
        return summary.dropFields("audit")

    summaries = parsed.select(
        *_SECTION_KEYS, F.transform("options", summarize_option).alias("options")
    )
    choices = _choose_options(summaries, fan_in=max(section_rows, 2))
    selected = lookup_join(parsed, choices, _SECTION_KEYS).withColumn(
        "repair", F.get("options", "choice")
    )
    return _apply_repairs(selected, is_whole=False)


def _aggregate_sections(rows: DataFrame) -> DataFrame:
    """Aggregate each section into its fault counts, its sorted rows, and their grammar ``terminals``."""
    role_initial, prev_role_initial = (
        F.left(role, F.lit(1)) for role in ("facts.role", "before.role")
    )
    is_blank = F.col("facts.last") == ""
    must_delete = is_blank | F.col("is_repeat")
    is_truncated = ~must_delete & ~F.col("facts.last").isin(*".!?")
    role_code = F.when(role_initial.isin(*"sua"), role_initial).otherwise(OTHER_ROLE)
    terminal = (
        F.when(must_delete, MUST_DELETE)
        .when(is_truncated, F.upper(role_code))
        .otherwise(role_code)
    )
    return rows.groupBy(*_SECTION_KEYS).agg(
        F.try_sum(
            F.greatest(F.try_subtract("facts.turn", "before.turn") - 1, F.lit(0))
        ).alias("gaps"),
        F.count_if(is_blank).alias("blank"),
        F.count_if(must_delete & ~is_blank).alias("duplicate"),
        F.count_if(is_truncated).alias("truncated"),
        F.count_if(
            ~F.concat(prev_role_initial, role_initial).isin(*VALID_TRANSITIONS)
        ).alias("illegal"),
        _concat_in_order("place", terminal).alias("terminals"),
        F.sort_array(
            F.collect_list(F.struct("place", "facts.turn", "facts.role", "text"))
        ).alias("rows"),
    )


def _parse_sections(sections: DataFrame, costs: EditCosts, is_whole: bool) -> DataFrame:
    """Add each section's repair ``options``: every entry of its parse cell, or only the best if ``is_whole``."""

    def cell_to_options(cell: Cell) -> list[tuple[str, int, int, str]]:
        symbols = [best_start_symbol(cell)] if is_whole else list(cell)
        edit_scripts = sorted({cell[symbol][1] for symbol in symbols})
        return [
            (
                symbol,
                cell[symbol][0],
                edit_scripts.index(cell[symbol][1]),
                cell[symbol][1],
            )
            for symbol in symbols
        ]

    def make_block_fn() -> BlockFunction:
        parser = RepairParser(costs)

        def parse_block(terminals: pa.Array) -> Mapping[str, list]:
            return {
                "options": [
                    cell_to_options(parser.parse(sequence))
                    for sequence in terminals.to_pylist()
                ]
            }

        return parse_block

    return with_block_columns(
        sections, F.col("terminals"), _OPTIONS_SCHEMA, make_block_fn
    )


def _choose_options(summaries: DataFrame, fan_in: int) -> DataFrame:
    """Return each section's ``choice`` (the index of its option in the optimal repair) and ``first_turn``.

    Groups of ``fan_in`` sections are merged recursively until each conversation is a single section. Its best
    option is then traced back down to the child sections, so no task holds more than ``fan_in`` cells.
    """
    spark_schema = StructType.fromDDL(_MERGED_OPTIONS_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def merge_group(key: tuple[pa.Scalar, pa.Scalar], sections: pa.Table) -> pa.Table:
        merged = _merge_section_options(sections.sort_by("section").to_pylist())
        return pa.Table.from_pylist(
            [{"conv_id": key[0].as_py(), "section": key[1].as_py(), **merged}],
            arrow_schema,
        )

    groups = summaries.withColumn("group", F.expr(f"section div {fan_in}")).groupBy(
        "conv_id", "group"
    )
    merged = materialize(groups.applyInArrow(merge_group, spark_schema))
    if merged.where(F.col("section") > 0).isEmpty():
        selected = merged.withColumns({"choice": F.col("best"), "first_turn": F.lit(0)})
    else:
        selected = merged.join(
            _choose_options(merged.select(*_SECTION_KEYS, "options"), fan_in).hint(
                "merge"
            ),
            _SECTION_KEYS,
        )
    child_choices = selected.select(
        "conv_id", "first_turn", F.inline(F.get("picks", "choice"))
    )
    return child_choices.select(
        *_SECTION_KEYS,
        "choice",
        (F.col("first_turn") + F.col("n_before")).alias("first_turn"),
    )


def _merge_section_options(sections: list[dict]) -> dict:
    """Merge adjacent sections into combined ``options``, their backpointers (``picks``) and the ``best`` index.

    Each edit script is replaced by its rank within its cell before merging. Ranks preserve the order of the
    concatenated scripts only if no script in a section is a prefix of another, so a turn inserted at a
    section boundary is assigned to the later section.
    """
    cells = [
        {
            option["stretch"]: (option["cost"], str(option["rank"]))
            for option in section["options"]
            if section is sections[-1] or not option["ends_inserted"]
        }
        for section in sections
    ]
    merged_cell = merge_cells(cells)
    options = []
    backpointers = []
    sorted_ranks = sorted({ranks for _, ranks in merged_cell.values()})
    for symbol, (cost, ranks) in merged_cell.items():
        child_choices, n_turns, next_role = [], 0, symbol[:1]
        for section, rank in zip(sections, map(int, ranks)):
            matches = [
                opt["rank"] == rank and opt["stretch"][:1] in ("", next_role)
                for opt in section["options"]
            ]
            option = section["options"][choice := matches.index(True)]
            child_choices.append((section["section"], choice, n_turns))
            if option["stretch"]:
                n_turns, next_role = (
                    n_turns + option["n_turns"],
                    dict(VALID_TRANSITIONS)[option["stretch"][1]],
                )
        options.append(
            (symbol, cost, sorted_ranks.index(ranks), n_turns, option["ends_inserted"])
        )
        backpointers.append(child_choices)
    return {
        "best": list(merged_cell).index(best_start_symbol(merged_cell)),
        "options": options,
        "picks": backpointers,
    }


def _apply_repairs(sections: DataFrame, is_whole: bool) -> DataFrame:
    """Apply each section's ``repair`` to its rows. Roles alternate, starting with the first role in ``stretch``."""
    edit_script = F.col("repair.audit")

    def build_message(step: Column, position: Column) -> Column:
        edit = F.substr(edit_script, step, F.lit(1))
        source_row = F.when(
            edit != "I",
            F.get(
                "rows", F.length(F.replace(F.left(edit_script, step), F.lit("I"))) - 1
            ),
        )
        is_user = (position % 2 == 0) == F.col("repair.stretch").startswith("u")
        return F.struct(
            F.when(edit == "K", source_row.role)
            .when(is_user, "user")
            .otherwise("assistant")
            .alias("role"),
            F.coalesce(source_row.text, F.lit("")).alias("text"),
            edit.alias("edit"),
            source_row.turn.alias("source_turn"),
        )

    steps = F.filter(
        F.sequence(F.lit(1), F.length(edit_script)),
        lambda step: F.substr(edit_script, step, F.lit(1)) != "D",
    )
    return sections.select(
        *_SECTION_KEYS,
        F.lit(is_whole).alias("is_whole"),
        *FAULT_TYPES,
        "repair.cost",
        "repair.audit",
        "first_turn",
        F.transform(steps, build_message).alias("messages"),
    )


def _concat_in_order(order_col: str, text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text.alias("text")))).text, ""
    )
