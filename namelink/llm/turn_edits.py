"""Edit operations that repair a conversation's role order, modelled as the layers of a lattice.

A valid conversation is empty, or has an optional system turn followed by pairs of user and assistant turns.
Roles are encoded by their initials. Each lattice state records how the conversation so far ends.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

from namelink.llm.lattice import Layer, Step

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
KEEP, REROLE, DELETE, INSERT = "KRDI"

# A *shape* encodes each turn as two characters: its role's initial and one of these status codes.
SOUND, TRUNCATED, UNUSABLE = ".tx"
OTHER_ROLE = "?"
# End marker for the shape of a conversation's last segment.
CLOSING = "$$"

# Maps each state to the expected next role (user or assistant) and the resulting state.
_EXPECTED_TRANSITIONS = {
    START: ("user", AFTER_USER),
    AFTER_SYSTEM: ("user", AFTER_USER),
    AFTER_USER: ("assistant", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("user", AFTER_USER),
}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free, and ``truncated`` is an extra penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "no edit may have a negative cost, and an insertion must cost something"
            )


class EditLattice:
    """Precomputed layers for every turn type. A step's label lists the insertions before a turn, then the turn's edit."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        turn_types = [
            initial + status
            for initial in "sua" + OTHER_ROLE
            for status in (SOUND, TRUNCATED, UNUSABLE)
        ]
        self._layers = {
            turn_type: Layer(self._steps(*turn_type)) for turn_type in turn_types
        }
        final_steps = [
            step for step in self._insertions() if step.exit in (START, AFTER_ASSISTANT)
        ]
        self._layers[CLOSING] = Layer(step._replace(exit=END) for step in final_steps)

    def layers(self, shape: str) -> list[Layer]:
        """Return the lattice layers for the turns encoded in ``shape``."""
        return [self._layers[shape[i : i + 2]] for i in range(0, len(shape), 2)]

    def _insertions(self) -> Iterator[Step]:
        """Yield steps of up to two insertions from each state. A third would reach the same state as the first."""
        for entry_state in _EXPECTED_TRANSITIONS:
            state = entry_state
            for count in range(3):
                yield Step(
                    INSERT * count, self._costs.insert * count, entry_state, state
                )
                _, state = _EXPECTED_TRANSITIONS[state]

    def _steps(self, role_initial: str, status: str) -> Iterator[Step]:
        for label, cost, entry_state, state in self._insertions():
            yield Step(label + DELETE, cost + self._costs.delete, entry_state, state)
            if status == UNUSABLE:
                continue
            (role, next_state), cost = _EXPECTED_TRANSITIONS[
                state
            ], cost + self._costs.truncated * (status == TRUNCATED)
            yield Step(
                label + REROLE, cost + self._costs.rerole, entry_state, next_state
            )
            if role.startswith(role_initial):
                yield Step(label + KEEP, cost, entry_state, next_state)
            elif (state, role_initial) == (START, "s"):
                yield Step(label + KEEP, cost, entry_state, AFTER_SYSTEM)


def iter_edited_turns(path: Sequence[Step]) -> Iterator[tuple[int | None, str | None]]:
    """Yield the original index (``None`` if inserted) and new role (``None`` if kept) of each turn after applying ``path``."""
    for index, step in enumerate(path):
        state = step.entry
        for edit in step.label.removesuffix(DELETE):
            role, state = _EXPECTED_TRANSITIONS[state]
            yield None if edit == INSERT else index, None if edit == KEEP else role
