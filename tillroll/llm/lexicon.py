"""A weighted lexicon of abusive terms, and a matcher that handles obfuscated spellings."""

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Smoothing term added to the word count, so that a single match does not dominate the score of a short text.
PRIOR_WORDS = 50

# Cyrillic, Greek and other homoglyphs of each Latin letter, uppercase first.
_HOMOGLYPHS = {
    "a": "АΑаαɑ",
    "b": "ВΒвь",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕΕеε",
    "g": "ɡ",
    "h": "НΗнһ",
    "i": "ІΙіιı",
    "j": "Јј",
    "k": "КΚкκ",
    "l": "ӏ",
    "m": "МΜм",
    "n": "Νпη",
    "o": "ОΟоο",
    "p": "РΡрρ",
    "s": "Ѕѕ",
    "t": "ТΤтτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХΧхχ",
    "y": "УΥуγ",
    "z": "Ζ",
}
# Soft hyphen, zero-width characters and combining marks, which can be inserted to obfuscate a word.
_INVISIBLE_CODE_POINTS = [
    0x00AD,
    *range(0x0300, 0x0370),
    *range(0x200B, 0x2010),
    0x2060,
    0xFEFF,
]
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("0134578@$", "oieastbas")

_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
} | dict.fromkeys(_INVISIBLE_CODE_POINTS)
_CONFUSABLE_PATTERN = re.compile(f"[{''.join(map(chr, _TO_LATIN))}]+")
_LEETSPEAK_PATTERN = re.compile(r"[0134578@$]+")
_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights``, plus ``exceptions``: phrases within which term matches are ignored.

    A term is a word or a phrase. A trailing ``*`` makes its last word a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()


# Seed lexicon for corpora with few or no labels: common English insults, with benign uses as exceptions.
ENGLISH_INSULTS = Lexicon(
    {
        "asshole*": 2.0,
        "bastard*": 1.5,
        "bitch*": 2.0,
        "dumb": 0.5,
        "fuck*": 2.0,
        "idiot*": 1.0,
        "imbecile*": 1.0,
        "jerk": 0.5,
        "kill yourself": 3.0,
        "moron*": 1.0,
        "shut up": 0.5,
        "stupid": 1.0,
    },
    (
        "bastard file",
        "bastard sword",
        "clean and jerk",
        "dumb terminal",
        "idiot proof",
        "jerk chicken",
        "keep it simple stupid",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash bag",
        "trash can",
    ),
)


def fold(text: str) -> list[str]:
    """Tokenize the text into lowercase words, normalizing homoglyphs and leetspeak to Latin letters.

    Accented letters are preserved because they distinguish words in many languages. Numbers are also preserved.
    """
    text = _CONFUSABLE_PATTERN.sub(
        lambda found: found[0].translate(_TO_LATIN), unicodedata.normalize("NFKC", text)
    )
    return _WORD.findall(_LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.lower()))


def _decode_leetspeak(found: re.Match) -> str:
    """Decode digits adjacent to a letter, symbols inside a word, and ``$`` at the start of a word."""
    prev_char = found.string[found.start() - 1 : found.start()]
    next_char = found.string[found.end() : found.end() + 1]
    if not (prev_char.isalpha() or next_char.isalpha()):
        return found[0]
    leet_chars = (
        found[0]
        .lstrip("" if prev_char.isalpha() else "@")
        .rstrip("" if next_char.isalpha() else "@$")
    )
    return leet_chars.translate(_LEETSPEAK_TABLE)


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        patterns = {
            _term_to_pattern(term): term_index
            for term_index, term in enumerate(lexicon.weights)
        }
        patterns |= dict.fromkeys(map(_term_to_pattern, lexicon.exceptions))
        # "1" is normalized to "i" but can also represent "l", so match that variant too.
        variants = {
            pattern.replace("l", "i"): term_index
            for pattern, term_index in patterns.items()
        }
        self._automaton = ahocorasick.Automaton()
        for pattern, term_index in (variants | patterns).items():
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term_index))
        self._automaton.make_automaton()

    def rates(self, text: bytes) -> dict[int, float]:
        """Return smoothed matches per 100 words, keyed by term index. Matches inside exceptions are ignored."""
        words = fold(text.decode(errors="replace"))
        raw_matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        matches = [
            (end - length, end, term_index) for end, (length, term_index) in raw_matches
        ]
        counts, exception_end = Counter(), -1
        for _, end, term_index in sorted(
            matches, key=lambda match: (match[0], -match[1])
        ):
            if term_index is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_index] += 1
        return {
            term_index: 100 * count / (len(words) + PRIOR_WORDS)
            for term_index, count in counts.items()
        }


def _term_to_pattern(term: str) -> str:
    return " " + " ".join(fold(term)) + ("" if term.endswith("*") else " ")
