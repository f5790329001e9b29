"""Declarative chat template defining turn delimiters, allowed role transitions and the loss mask."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote, unquote

# Initial and final states. Role states are percent-encoded and never contain parentheses, so they cannot collide.
START, END = "(start)", "(end)"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `opening`, `text` and `closing` segments. `loss` lists the segments to train on per role.

    `may_follow` is the transition table of a finite-state machine whose state is the previous role. Control strings in
    the text are escaped by inserting a backslash after their first character. Occurrences that already have
    backslashes there get one more, which keeps escaping reversible.
    """

    opening: str
    closing: str
    control_strings: tuple[str, ...]
    may_follow: Mapping[str, tuple[str, ...]]
    loss: Mapping[str, tuple[str, ...]]

    def __post_init__(self) -> None:
        _, _, role_suffix = self.opening.partition("{role}")
        if self.opening.count("{role}") != 1 or not re.match(r"[^\w.~%-]", role_suffix):
            raise ValueError(
                "the opening needs one {role}, followed by a character that cannot be part of a role"
            )
        if not self.closing.lstrip("\n").startswith(self.control_strings):
            raise ValueError("the closing must start with a control string")
        first_chars = {control[0] for control in self.control_strings}
        if "\\" in first_chars or any(
            len(c) < 2 or {*first_chars, "\\"} & set(c[1:])
            for c in self.control_strings
        ):
            raise ValueError(
                "a control string needs a first character that occurs inside none, and no backslash"
            )

    def step(self, state: str, role: str) -> tuple[str, bool]:
        """Return the next state and whether the transition is valid. Invalid transitions still advance the state."""
        next_state = quote(role, safe="")
        return next_state, next_state in self.may_follow.get(state, ())

    def may_end(self, state: str) -> bool:
        return END in self.may_follow.get(state, ())

    def segments(self, state: str, text: str) -> list[tuple[str, bool]]:
        """Render the turn for `state` as one `(text, included_in_loss)` pair per segment."""
        parts = {
            "opening": self.opening.replace("{role}", state),
            "text": self.escape(text),
            "closing": self.closing,
        }
        return [
            (part, name in self.loss.get(state, ())) for name, part in parts.items()
        ]

    def escape(self, text: str) -> str:
        return re.sub(self._control_starts(""), lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(self._control_starts(r"\\"), lambda match: match[0][0], text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield `(role, text)` for each complete formatted turn, using only the delimiters."""
        role_prefix, _, role_suffix = self.opening.partition("{role}")
        for turn in formatted.split(self.closing)[:-1]:
            role, _, text = turn.removeprefix(role_prefix).partition(role_suffix)
            yield unquote(role), self.unescape(text)

    def _control_starts(self, suffix_pattern: str) -> str:
        return "|".join(
            rf"{re.escape(c[0])}{suffix_pattern}(?=\\*{re.escape(c[1:])})"
            for c in self.control_strings
        )


CHATML = ChatTemplate(
    opening="<|im_start|>{role}\n",
    closing="<|im_end|>\n",
    control_strings=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    may_follow={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant", END),
        "assistant": ("user", "tool", END),
        "tool": ("assistant", "tool"),
    },
    loss={"assistant": ("text",)},
)
