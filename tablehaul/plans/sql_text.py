"""Split a SQL script into statements. Parsing them is left to Spark."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

_TOKEN_PATTERN = re.compile(
    r"""(?P<quoted>\br'[^']*'|\br"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|(?:`[^`]*`)+)
      | (?P<comment>--[^\r\n]*|/\*(?:(?!/\*|\*/).|/\*.*?\*/)*+\*/)
      | (?P<open>[(\[]|(?<!\.)\bCASE\b)
      | (?P<close>[)\]]|(?<!\.)\bEND\b(?!\s+(?:IF|WHILE|LOOP|REPEAT|FOR)\b)(?:\s+CASE\b)?)
      | (?P<begin>\bBEGIN\b(?!\s*(?:;|TRAN(?:SACTION)?\b|WORK\b)))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Matches the text preceding a BEGIN that opens a block, as opposed to a column named "begin".
_BLOCK_PREFIX_PATTERN = re.compile(
    r"(?:\A|[;:]|\b(?:BEGIN|THEN|ELSE|DO|LOOP|REPEAT|HANDLER\s[^;]*))\s*\Z",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class SqlText:
    """SQL text and its ``outline``, a masked copy of the same length that is safe to search with regexes.

    In the outline, comments are masked with spaces and quoted identifiers with backticks. String literals,
    bracketed expressions, ``CASE ... END`` and ``BEGIN ... END`` are masked with ``#``.
    """

    text: str
    outline: str

    @classmethod
    def of(cls, text: str, backslash_escapes: bool = True) -> "SqlText":
        """Build a ``SqlText``. A backslash can escape a quote in Spark SQL, but is a literal in standard SQL."""
        outline, open_offsets = list(text), []
        for token in _TOKEN_PATTERN.finditer(
            text if backslash_escapes else text.replace("\\", "_")
        ):
            start, end = token.span()
            match token.lastgroup:
                case "comment":
                    outline[start:end] = " " * (end - start)
                case "quoted":
                    outline[start:end] = ("`" if text[start] == "`" else "#") * (
                        end - start
                    )
                case "open":
                    open_offsets.append(start)
                case "begin" if _BLOCK_PREFIX_PATTERN.search("".join(outline[:start])):
                    open_offsets.append(start)
                case "close" if (
                    open_offsets
                    and text[open_offsets[-1]].isalpha() == text[start].isalpha()
                ):
                    start = open_offsets.pop()
                    outline[start:end] = "#" * (end - start)
        return cls(text, "".join(outline))

    def split(self, separator: str) -> Iterator["SqlText"]:
        """Split on the ``separator`` regex and yield the trimmed, non-empty parts."""
        start = 0
        for separator_match in re.finditer(
            rf"{separator}|\Z", self.outline, re.IGNORECASE
        ):
            part = self._trimmed(start, separator_match.start())
            if part.text:
                yield part
            start = separator_match.end()

    def match(self, pattern: str) -> dict[str, "SqlText"] | None:
        """Return the non-empty named groups if the verbose regex ``pattern`` matches the whole outline."""
        full_match = re.fullmatch(
            pattern, self.outline, re.IGNORECASE | re.DOTALL | re.VERBOSE
        )
        if not full_match:
            return None
        return {
            name: self._trimmed(*full_match.span(name))
            for name, text in full_match.groupdict().items()
            if text
        }

    def _trimmed(self, start: int, end: int) -> "SqlText":
        segment = self.outline[start:end]
        start, end = start + len(segment) - len(segment.lstrip()), start + len(
            segment.rstrip()
        )
        return SqlText(self.text[start:end], self.outline[start:end])


def split_statements(script: str, backslash_escapes: bool = True) -> list[SqlText]:
    """Split a script into statements, ignoring semicolons in comments, quotes and ``BEGIN ... END`` blocks."""
    return list(SqlText.of(script, backslash_escapes).split(";"))


def strip_comments(sql: str) -> str:
    return _TOKEN_PATTERN.sub(
        lambda token: " " if token.lastgroup == "comment" else token[0], sql
    )
