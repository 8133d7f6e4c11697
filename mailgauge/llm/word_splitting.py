"""Pre-tokenization for byte-level BPE: splits texts into words that are encoded independently."""

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The pre-tokenization pattern that the public BPE rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of the letters and digits added after Unicode 16, the version tiktoken uses.
_AFTER_UNICODE_16 = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHARACTER = (
    "["
    + regex.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16)
    + "]"
)
_PLACEHOLDER_SYMBOL = "\N{REPLACEMENT CHARACTER}"


def find_pattern_matches(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.Array:
    """Return the list of pattern matches for each text, or an empty list for null.

    Letters and digits added after Unicode 16 are treated as symbols, even if the ``regex`` package supports them.
    """
    word_re = regex.compile(pattern)
    newer_char_re = regex.compile(_NEWER_CHARACTER)

    def find_matches(text: str, has_newer_chars: bool | None) -> list[str]:
        # ``findall`` is faster, but returns capture groups instead of full matches if the pattern has any.
        if not has_newer_chars and not word_re.groups:
            return word_re.findall(text)
        return [
            text[slice(*match.span())]
            for match in word_re.finditer(newer_char_re.sub(_PLACEHOLDER_SYMBOL, text))
        ]

    flags = pc.match_substring_regex(texts, _NEWER_CHARACTER).to_pylist()
    return pa.array(
        (find_matches(text.as_py() or "", flag) for text, flag in zip(texts, flags)),
        pa.list_(pa.string()),
    )
