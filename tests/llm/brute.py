"""Plain versions of the text measures that the operators must agree with."""

from __future__ import annotations

import re
from collections import Counter


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def measures(text: str | None) -> dict[str, int]:
    words = words_of(text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }
