"""Pre-tokenization regex that splits text into pieces for byte pair encoding (BPE)."""

from __future__ import annotations

import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokenization pattern used by the byte-level BPE tokenizers of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters with the Unicode White_Space property.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SURROGATES = slice(0xD800, 0xE000)


def compiled_split_pattern() -> re.Pattern[str]:
    """Compile `SPLIT_PATTERN`, expanding its character classes from Arrow's Unicode tables.

    Token ids depend on which characters are letters or digits, and this varies by Unicode version.
    Arrow uses the same version as tiktoken, whereas Python's is older.
    """
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    codes[_SURROGATES] = 0
    characters = pa.array(codes.view("<U1"))
    letters = _build_char_class(pc.utf8_is_alpha(characters))
    digits = _build_char_class(pc.utf8_is_numeric(characters))
    expansions = {
        r"[^\s\p{L}\p{N}]": f"[^{_SPACES}{letters}{digits}]",
        r"\p{L}": f"[{letters}]",
        r"\p{N}": f"[{digits}]",
        r"\s": f"[{_SPACES}]",
        r"\S": f"[^{_SPACES}]",
    }
    class_pattern = "|".join(map(re.escape, expansions))
    return re.compile(
        re.sub(class_pattern, lambda match: expansions[match[0]], SPLIT_PATTERN)
    )


def _build_char_class(is_member: pa.Array) -> str:
    """Convert a code point mask to regex character class ranges, without the brackets."""
    mask = is_member.to_numpy(zero_copy_only=False)
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return "".join(
        f"{chr(start)}-{chr(end - 1)}" for start, end in boundaries.reshape(-1, 2)
    )
