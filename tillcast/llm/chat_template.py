"""Chat template: each turn is ``### role:``, a newline, the text, ``</turn>`` and a newline.

Backslashes and anything that could be mistaken for a delimiter or a tokenizer special token are escaped with a
backslash. This prevents a turn's content from being parsed as another turn, and unescaping restores the original.
"""

import re
from collections.abc import Iterator

END_OF_TURN = "</turn>\n"

_CONTROL_PATTERN = r"\\|(?<=#)#|(?<=<)[/|]"
_IN_TEXT = re.compile(_CONTROL_PATTERN)
_IN_ROLE = re.compile(f"{_CONTROL_PATTERN}|:")
_ESCAPE_REGEX = re.compile(r"\\(.)", re.DOTALL)
_TURN_REGEX = re.compile(rf"### ((?:[^\\:]|\\.)*):\n(.*?){END_OF_TURN}", re.DOTALL)


def format_header(role: str) -> str:
    """Return the header line of a turn, with the role escaped."""
    return "### " + _IN_ROLE.sub(r"\\\g<0>", role) + ":\n"


def escape(text: str) -> str:
    """Escape text for use as the body of a turn."""
    return _IN_TEXT.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Remove the escaping added by ``escape``."""
    return _ESCAPE_REGEX.sub(r"\1", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Parse formatted text into unescaped ``(role, text)`` pairs, one per turn."""
    return (
        (unescape(role), unescape(text))
        for role, text in _TURN_REGEX.findall(formatted_text)
    )
