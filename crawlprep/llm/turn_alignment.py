"""Minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

Uses dynamic programming over the four states of that pattern, one turn at a time. A frontier
holds each state's cost relative to the overall minimum, in lexicographic order of the edit
sequences, which breaks ties. The number of distinct frontiers is bounded, so transitions are
memoized and a turn's backpointers are stored as a single 16-bit index.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product

from pyarrow import fs

from crawlprep.storage import files

KEEP, REROLE, DELETE, INSERT = "KRDI"
START, PROMPTED, ASKED, ANSWERED = range(4)

_NEXT_STATE = {
    (START, "s"): PROMPTED,
    (START, "u"): ASKED,
    (PROMPTED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_CLOSING_INSERTS = {START: 0, PROMPTED: 2, ASKED: 1, ANSWERED: 0}
# Edit sequences that consume one turn, in lexicographic order. Two inserts before a turn never
# help, and insert-then-delete is equivalent to delete-then-insert, which sorts first.
_EDIT_STEPS = (DELETE, INSERT + KEEP, INSERT + REROLE, KEEP, REROLE)

Frontier = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a ``truncated`` turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(f"Every edit must cost something: {self}")

    def of(self, edit: str, is_truncated: bool) -> int:
        if edit in (KEEP, REROLE):
            return self.rerole * (edit == REROLE) + self.truncated * is_truncated
        return self.delete if edit == DELETE else self.insert


def get_expected_role(state: int) -> str:
    """Return the role that an inserted or relabelled turn must have in ``state``."""
    return "assistant" if state == ASKED else "user"


def get_next_state(state: int, edits: str, role_initial: str) -> int | None:
    """Return the state after applying ``edits`` to a turn, or None if the transition is invalid."""
    for edit in edits.replace(DELETE, ""):
        state = _NEXT_STATE.get(
            (state, role_initial if edit == KEEP else get_expected_role(state)[0])
        )
    return state


class SpillingStack:
    """A stack of 16-bit integers that holds ``page_size`` in memory and spills the rest to ``uri``."""

    def __init__(self, uri: str, page_size: int):
        self._uri, self._page_size = uri, page_size
        self._page, self._spilled = array("H"), []

    def push(self, value: int) -> None:
        if len(self._page) == self._page_size:
            filesystem, spill_dir = fs.FileSystem.from_uri(self._uri)
            filesystem.create_dir(spill_dir)
            self._spilled.append(f"{spill_dir}/{files.generate_unique_name('page')}")
            with filesystem.open_output_stream(self._spilled[-1]) as file:
                file.write(self._page.tobytes())
            self._page = array("H")
        self._page.append(value)

    def pop_all(self) -> Iterator[int]:
        page, self._page = self._page, array("H")
        yield from reversed(page)
        while self._spilled:
            (filesystem, _), path = (
                fs.FileSystem.from_uri(self._uri),
                self._spilled.pop(),
            )
            with filesystem.open_input_stream(path) as file:
                page = array("H", file.read())
            filesystem.delete_file(path)
            yield from reversed(page)


class TurnAligner:
    """Aligns a stream of turns, one conversation at a time, in constant memory."""

    def __init__(self, costs: EditCosts, spill_uri: str, page_size: int):
        self._costs, self._frontier = costs, ((START, 0),)
        self._backward, self._forward = (
            SpillingStack(spill_uri, page_size) for _ in range(2)
        )
        self._pointers: list[dict[int, tuple[int, int]]] = []
        self._transition = cache(self._compute_transition)

    def add(self, role_initial: str, must_delete: bool, is_truncated: bool) -> None:
        role_initial = role_initial if role_initial in ("s", "u", "a") else ""
        self._frontier, pointer_index = self._transition(
            self._frontier, role_initial, must_delete, is_truncated
        )
        self._backward.push(pointer_index)

    def finish(self) -> Iterator[str]:
        """Yield the edits for the added turns in order, and reset for the next conversation."""

        def final_cost(entry: tuple[int, int]) -> int:
            return entry[1] + self._costs.insert * _CLOSING_INSERTS[entry[0]]

        state, _ = min(self._frontier, key=final_cost)
        closing_inserts, self._frontier = INSERT * _CLOSING_INSERTS[state], (
            (START, 0),
        )
        for pointer_index in self._backward.pop_all():
            state, step = self._pointers[pointer_index][state]
            self._forward.push(step)
        for step in self._forward.pop_all():
            yield from _EDIT_STEPS[step]
        yield from closing_inserts

    def _compute_transition(
        self,
        frontier: Frontier,
        role_initial: str,
        must_delete: bool,
        is_truncated: bool,
    ) -> tuple[Frontier, int]:
        # Candidates are generated in lexicographic order, so the first one wins a tie on cost.
        best = {}
        for (state, cost), edits in product(
            frontier, _EDIT_STEPS[:1] if must_delete else _EDIT_STEPS
        ):
            next_state = get_next_state(state, edits, role_initial)
            cost += sum(self._costs.of(edit, is_truncated) for edit in edits)
            if next_state is not None and (
                next_state not in best or cost < best[next_state][0]
            ):
                best.pop(next_state, None)
                best[next_state] = cost, (state, _EDIT_STEPS.index(edits))

        # Any state can match another's continuation with two inserts and a deletion, so states
        # that exceed the minimum cost by more than that cannot be optimal and are pruned.
        min_cost = min(cost for cost, _ in best.values())
        max_cost = min_cost + 2 * self._costs.insert + self._costs.delete
        frontier = tuple(
            (state, cost - min_cost)
            for state, (cost, _) in best.items()
            if cost <= max_cost
        )
        backpointers = {state: best[state][1] for state, _ in frontier}
        if backpointers not in self._pointers:
            self._pointers.append(backpointers)
        return frontier, self._pointers.index(backpointers)
