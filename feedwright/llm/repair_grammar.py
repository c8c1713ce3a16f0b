"""Minimum-cost repair of a conversation's role sequence using weighted CYK parsing.

A valid conversation is either empty or an optional system turn followed by user/assistant turn pairs.
The grammar is in Chomsky normal form. Each nonterminal represents a contiguous part of a valid conversation
and is named by the initials of its first and last roles; ``EMPTY`` represents rows that are all deleted.
For one span of rows, a *cell* maps each nonterminal to the minimum ``(cost, audit)`` that derives the span.
The audit is an edit script with one letter per operation: Keep, Rerole, Delete or Insert.

Of two equal-cost audits for the same span, neither can be a prefix of the other, since the longer one would
only add insertions. The minimal audit of a span is therefore a concatenation of minimal audits of its subspans.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

Repair = tuple[int, str]
Cell = dict[str, Repair]

# Each row is encoded as one terminal: its role's initial (uppercase if the text is truncated) or one of these.
OTHER_ROLE = "o"
MUST_DELETE = "x"

VALID_TRANSITIONS = ("su", "ua", "au")
EMPTY = ""

_SPAN_NONTERMINALS = ("ss", "su", "sa", "uu", "ua", "au", "aa")
_START_SYMBOLS = (EMPTY, "sa", "ua")
_SINGLE_TURN_NONTERMINALS = ("uu", "aa")
_BINARY_RULES = (
    *(
        (left[0] + right[1], left, right)
        for left in _SPAN_NONTERMINALS
        for right in _SPAN_NONTERMINALS
        if left[1] + right[0] in VALID_TRANSITIONS
    ),
    *((symbol, EMPTY, symbol) for symbol in _SPAN_NONTERMINALS),
    *((symbol, symbol, EMPTY) for symbol in (EMPTY, *_SPAN_NONTERMINALS)),
)
_MAX_CHART_CELLS = 30_000


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; a truncated row that is not deleted adds ``truncated``."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert < 1:
            raise ValueError(
                f"no cost may be negative, and inserting must cost something: {self}"
            )


class RepairParser:
    """CYK parser that fills the chart bottom-up, trying every split of spans up to ``chart_rows`` long.

    A cell depends only on its span's terminals, so the chart is cached across conversations. Every subspan
    of a nonterminal is itself a nonterminal, so a derivation can be regrouped around any split point. Longer
    spans therefore need only one split each, and are merged pairwise until one span covers all rows.
    """

    def __init__(self, costs: EditCosts = EditCosts(), chart_rows: int = 12) -> None:
        self._costs, self._chart_rows = costs, chart_rows
        self._inserted = dict.fromkeys(_SINGLE_TURN_NONTERMINALS, (costs.insert, "I"))
        self._chart: dict[str, Cell] = {}

    def parse(self, terminals: str) -> Cell:
        """Return the cell spanning all ``terminals``."""
        chunk_size = self._chart_rows
        return merge_cells(
            [
                self._fill_chart(terminals[start : start + chunk_size])
                for start in range(0, len(terminals), chunk_size)
            ]
        )

    def _fill_chart(self, terminals: str) -> Cell:
        chart = self._chart
        if terminals in chart:
            return chart[terminals]
        if len(chart) > _MAX_CHART_CELLS:
            chart.clear()
        for length in range(1, len(terminals) + 1):
            for span in (
                terminals[start : start + length]
                for start in range(len(terminals) - length + 1)
            ):
                if span not in chart:
                    cell = self._one_row(span) if length == 1 else {}
                    for split in range(1, length):
                        _apply_binary_rules(
                            cell, chart[span[:split]], chart[span[split:]]
                        )
                    chart[span] = self._closed_under_insertion(cell)
        return chart[terminals]

    def _one_row(self, terminal: str) -> Cell:
        cell = {EMPTY: (self._costs.delete, "D")}
        if terminal != MUST_DELETE:
            role_initial = terminal.lower()
            penalty = self._costs.truncated * terminal.isupper()
            cell |= dict.fromkeys(
                _SINGLE_TURN_NONTERMINALS, (self._costs.rerole + penalty, "R")
            )
            if role_initial != OTHER_ROLE:
                cell[2 * role_initial] = (penalty, "K")
        return cell

    def _closed_under_insertion(self, cell: Cell) -> Cell:
        """Apply insertions on both sides of ``cell`` until it reaches a fixed point. Insertions consume no rows."""
        previous = None
        while cell != previous:
            previous = dict(cell)
            _apply_binary_rules(
                _apply_binary_rules(cell, self._inserted, previous),
                previous,
                self._inserted,
            )
        return cell


def merge_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of adjacent spans into a single cell covering all of them."""
    while len(cells) > 1:
        merged = [
            _apply_binary_rules({}, left, right)
            for left, right in zip(cells[0::2], cells[1::2])
        ]
        cells = [*merged, *cells[2 * len(merged) :]]
    return cells[0] if cells else {EMPTY: (0, "")}


def best_start_symbol(cell: Cell) -> str:
    """Return the start symbol that derives a valid conversation with the minimum ``(cost, audit)``."""
    return min((symbol for symbol in _START_SYMBOLS if symbol in cell), key=cell.get)


def _apply_binary_rules(cell: Cell, left: Cell, right: Cell) -> Cell:
    """Apply the binary rules to two adjacent cells, updating ``cell`` in place with any better repairs."""
    for symbol, left_symbol, right_symbol in _BINARY_RULES:
        if left_symbol in left and right_symbol in right:
            repair = (
                left[left_symbol][0] + right[right_symbol][0],
                left[left_symbol][1] + right[right_symbol][1],
            )
            if symbol not in cell or repair < cell[symbol]:
                cell[symbol] = repair
    return cell
