"""Normalises obfuscated spellings used to evade word filters into a canonical form."""

import re
import unicodedata

# Maps Cyrillic, Greek and uncommon Latin letters to their ASCII lookalikes.
_HOMOGLYPHS = {
    **str.maketrans("АВЕЅІЈКМНОРСТУХ", "ABESIJKMHOPCTYX"),
    **str.maketrans("авеѕіјкмнорстухһԁԛԝ", "abesijkmhopctyxhdqw"),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
    **str.maketrans("αεικνορτυχ", "aeikvoptux"),
    **str.maketrans("đɡıłø", "dgilo"),
}

# Leetspeak substitutions. "1" can mean "i" or "l", so both normalise to "i".
_DIGIT_SUBSTITUTIONS = str.maketrans("01345789l", "oieastbgi")
_SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i", "|": "i"}

# Treat a symbol as a letter inside a word. Also match one leading dollar sign, or one or two
# trailing ones.
_OBFUSCATION_PATTERN = re.compile(
    r"[@$!|](?:(?<=\w.)(?=\w)|(?<=\$)(?<!\$\$)(?=[^\W\d])|(?<=\w\$)\$?(?!\$))"
)
_NUMBER_PATTERN = re.compile(r"[0-9](?<!\w.)[0-9]*+(?!\w)")


class _LazySkeletonTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        chars = (
            unicodedata.normalize("NFKC", chr(codepoint))
            .translate(_HOMOGLYPHS)
            .casefold()
        )
        visible = (
            char
            for char in chars
            if unicodedata.category(char) not in ("Mn", "Me", "Cf")
        )
        self[codepoint] = "".join(
            c if c.isalnum() or c in _SYMBOL_SUBSTITUTIONS else " " for c in visible
        )
        return self[codepoint]


_SKELETON_TABLE = _LazySkeletonTable()
_LETTER_TABLE = _DIGIT_SUBSTITUTIONS | str.maketrans(
    dict.fromkeys(_SYMBOL_SUBSTITUTIONS, " ")
)


def folded_words(text: str) -> list[str]:
    """Split text into words, normalising case, homoglyphs and leetspeak.

    Uncomposed combining marks and invisible characters are removed. Accented letters are preserved
    because in many languages they distinguish an insult from a harmless word. Standalone numbers
    are not obfuscated words and are dropped.
    """
    skeleton = unicodedata.normalize("NFC", text).translate(_SKELETON_TABLE)
    deobfuscated = _OBFUSCATION_PATTERN.sub(
        lambda match: _SYMBOL_SUBSTITUTIONS[match[0][0]] * len(match[0]), skeleton
    )
    return _NUMBER_PATTERN.sub(" ", deobfuscated).translate(_LETTER_TABLE).split()
