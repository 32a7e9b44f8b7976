"""Declarative chat templates and the state machine that formats turns and validates role order."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

ROLE, TEXT = "{role}", "{text}"

# Characters that can appear in a percent-encoded role.
ROLE_CHARACTERS = "A-Za-z0-9_.~%-"


class Segment(NamedTuple):
    """A span of formatted text and whether it contributes to the training loss."""

    text: str
    loss: bool


class SegmentTemplate(NamedTuple):
    """A segment pattern with `{role}` and `{text}` placeholders, and the roles for which it contributes to the loss."""

    pattern: str
    loss_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the `turn` format, the control tokens to escape in text (`controls`) and the allowed role order.

    `opening` precedes a conversation's first turn and `closing` follows its last. To keep the output parseable,
    a turn must start with a control token, include the role, and terminate the text with a control token.
    """

    turn: tuple[SegmentTemplate, ...]
    controls: tuple[str, ...]
    first_roles: tuple[str, ...]
    next_roles: Mapping[str, tuple[str, ...]]
    last_roles: tuple[str, ...]
    opening: str = ""
    closing: str = ""

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        suffixes = [control[1:] for control in self.controls]
        if (
            not all(suffixes)
            or "\\" in "".join(self.controls)
            or first_chars & set("".join(suffixes))
        ):
            raise ValueError(
                "Controls have two characters or more, no backslash, and no other's initial inside."
            )
        control_re = f"(?:{'|'.join(map(re.escape, self.controls)) or '(?!)'})"
        literal_re = f"(?:(?!{ROLE}|{TEXT}).)*"
        turn_re = f"{control_re}{literal_re}{ROLE}(?!{TEXT})[^{ROLE_CHARACTERS}]{literal_re}{TEXT}{control_re}{literal_re}"
        if not re.fullmatch(turn_re, self.layout, re.DOTALL):
            raise ValueError(
                f"A turn must read: a control, {ROLE}, a delimiter, {TEXT}, a control."
            )

    @property
    def layout(self) -> str:
        """The full turn pattern, including both placeholders."""
        return "".join(segment.pattern for segment in self.turn)


CHAT_ML = ChatTemplate(
    turn=(
        SegmentTemplate("<|im_start|>{role}\n"),
        SegmentTemplate("{text}", loss_for=("assistant",)),
        SegmentTemplate("<|im_end|>\n"),
    ),
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    first_roles=("system", "user"),
    next_roles={
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    last_roles=("assistant",),
    closing="<|endoftext|>",
)


class RoleStateMachine:
    """A finite-state machine whose state is the previous turn's role, or None at the start.

    Each transition emits segments. Invalid transitions are still applied, but also return an error message.
    """

    def __init__(self, template: ChatTemplate):
        self._template = template
        self._allowed = {None: template.first_roles, **template.next_roles}
        escape_patterns = (
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in template.controls
        )
        self._imitation = re.compile("|".join(escape_patterns))

    def _escaped(self, text: str) -> str:
        """Escape control tokens, even already escaped ones, by inserting a backslash after the first character.

        Removing one backslash restores the original. All other text is unchanged.
        """
        return self._imitation.sub(r"\g<0>\\", text)

    def step(
        self, state: str | None, role: str, text: str
    ) -> tuple[list[Segment], str | None]:
        """Return the turn's segments, and an error message if `role` cannot follow `state`."""
        segments = [Segment(self._template.opening, False)] if state is None else []
        encoded_role = quote(role, safe="")
        escaped_text = self._escaped(text)
        for pattern, loss_for in self._template.turn:
            segments.append(
                Segment(
                    pattern.replace(ROLE, encoded_role).replace(TEXT, escaped_text),
                    role in loss_for,
                )
            )
        if role in self._allowed.get(state, ()):
            return segments, None
        return segments, (
            f"begins with {role!r}" if state is None else f"{role!r} follows {state!r}"
        )

    def finish(self, state: str) -> tuple[list[Segment], str | None]:
        """Return the closing segments, and an error message if `state` is not a valid final role."""
        error = None if state in self._template.last_roles else f"ends with {state!r}"
        return [Segment(self._template.closing, False)], error
