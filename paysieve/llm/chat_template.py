r"""Chat template for formatting and parsing conversation turns.

    <|turn|>user<|content|>What is this? <|image|><|end|>
    <|turn|>assistant<|content|>A cat.<|end|>

Text that resembles one of these markers, or the `<s>` and `[INST]` of other templates, is escaped with a
backslash after its first character: `<\|end|>`, `<\/s>`. Text that already looks escaped gets an extra
backslash, so escaping is reversible. All other text, including backslashes, is unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

TURN = "<|turn|>"
CONTENT = "<|content|>"
END = "<|end|>\n"
# A part needs only the fields of its type: text, image, audio or document.
PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"

_CONTROL = re.compile(r"<(?=\\*+(?:\||/?s>|/?SYS>))|\[(?=\\*+/?INST\])")
_ESCAPED_CONTROL = re.compile(rf"({_CONTROL.pattern})\\")

Part = Mapping[str, Any]


@dataclass(frozen=True)
class AttachmentCosts:
    """A model's token costs per attachment type, with default sizes for attachments that specify none."""

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    tokens_per_second: float = 25
    tokens_per_page: int = 768
    usual_image_pixels: int = 448
    usual_seconds: float = 30


class TurnVisitor:
    """Flattens the parts of one turn in visit order. Offsets are measured in code points."""

    def __init__(self, role: str, costs: AttachmentCosts) -> None:
        self._costs = costs
        self._written = [TURN + escape(role) + CONTENT]
        self._length = len(self._written[0])
        self._open_text: list[str] = []
        self.text_spans: list[tuple[int, int]] = []
        self.attachments: list[dict[str, Any]] = []

    def visit(self, part: Part) -> None:
        """Dispatch on the part's type. A missing type is treated as text, and an unknown type as a document."""
        getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_document)(part)

    def visit_text(self, part: Part) -> None:
        self._open_text.append(part.get("text") or "")

    def visit_image(self, part: Part) -> None:
        dimensions = [
            _get_size_or_default(part, field, self._costs.usual_image_pixels)
            for field in ("width", "height")
        ]
        n_patches = math.prod(
            math.ceil(pixels / self._costs.patch_pixels) for pixels in dimensions
        )
        self._attach("image", part, min(n_patches, self._costs.max_image_tokens))

    def visit_audio(self, part: Part) -> None:
        seconds = _get_size_or_default(part, "seconds", self._costs.usual_seconds)
        self._attach("audio", part, math.ceil(seconds * self._costs.tokens_per_second))

    def visit_document(self, part: Part) -> None:
        self._attach(
            "document",
            part,
            _get_size_or_default(part, "pages", 1) * self._costs.tokens_per_page,
        )

    def finish(self) -> str:
        """Flush any buffered text and return the formatted turn."""
        self._close_text()
        return "".join(self._written) + END

    def _attach(self, kind: str, part: Part, n_tokens: int) -> None:
        self._close_text()
        self.attachments.append(
            {
                "type": kind,
                "uri": part.get("uri"),
                "position": self._length,
                "n_tokens": n_tokens,
            }
        )
        self._write(f"<|{kind}|>")

    def _close_text(self) -> None:
        """Flush buffered text. Adjacent parts are escaped together to catch markers split across parts."""
        start = self._length
        self._write(escape("".join(self._open_text)))
        self._open_text.clear()
        if self._length > start:
            self.text_spans.append((start, self._length))

    def _write(self, text: str) -> None:
        self._written.append(text)
        self._length += len(text)


def escape(text: str) -> str:
    """Escape any text that could be mistaken for a control marker."""
    return _CONTROL.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse the escaping applied by `escape`."""
    return _ESCAPED_CONTROL.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the unescaped role and content of each turn. Attachments appear as their placeholders."""
    for turn in formatted.split(END)[:-1]:
        role, _, content = turn.removeprefix(TURN).partition(CONTENT)
        yield unescape(role), unescape(content)


def _get_size_or_default(part: Part, field: str, default: float) -> float:
    size = part.get(field)
    return size if size is not None and 0 < size < math.inf else default
