"""Weighted term matching for text that may use obfuscated spelling."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

import ahocorasick

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(zip("АВЕКМНОРСТУХІЈЅ", "abekmhopctyxijs")),
    **dict(zip("авекмнорстухіјѕԁԛԝһӏ", "abekmhopctyxijsdqwhl")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεικνορτυχıɡ", "abeikvoptuxig")),
}
# Leetspeak substitutions. The digit 1 is ambiguous, so it maps to a placeholder for i or l.
_I_OR_L = "|"
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", f"o{_I_OR_L}eastbgasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")


class _NormalizationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        character = chr(code)
        category = unicodedata.category(chr(code))
        if category[0] in "LNM" or character in "@$!":
            self[code] = _HOMOGLYPHS.get(character) or character.casefold()
        else:
            self[code] = "" if category == "Cf" else " "
        return self[code]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_text(text: str | None) -> str:
    """Normalise text to lower-case words, with a single space before and after each.

    Compatibility forms and homoglyphs map to the letters they resemble, and invisible characters
    are removed. Digits adjacent to a letter, and symbols preceding one, are decoded as leetspeak.
    The digit 1 becomes ``|``, which matches both i and l.
    """
    normalized = unicodedata.normalize("NFKC", text or "").translate(
        _NORMALIZATION_TABLE
    )
    return " ".join(
        ["", *_LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split(), ""]
    )


def _decode_leetspeak(run: re.Match) -> str:
    follows_letter = run.string[run.start() - 1 : run.start()].strip()
    precedes_letter = run.string[run.end() : run.end() + 1].strip()
    if not (follows_letter or precedes_letter):
        return re.sub("[@$!]", " ", run[0])
    leet_chars = run[0] if follows_letter else run[0].lstrip("!")
    return (leet_chars if precedes_letter else leet_chars.rstrip("@$!")).translate(
        _LEETSPEAK_TABLE
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus exception phrases within which matches are ignored.

    A text's *density* is its total match weight divided by its word count plus ``padding_words``.
    This smoothing stops a single match from giving a very short text an extreme value. A density
    equal to ``threshold`` scores 0.5.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    threshold: float = 0.002
    padding_words: int = 100


class LexiconMatcher:
    """Finds all lexicon phrases in a single pass using an Aho-Corasick automaton.

    The automaton treats i, l and their placeholder as equal. Each match is then disambiguated,
    with exceptions taking precedence over terms, and higher weights over lower ones.
    """

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        terms = sorted(lexicon.weights.items(), key=lambda term: -term[1])
        phrases_by_key = defaultdict(list)
        for phrase, weight in [*dict.fromkeys(lexicon.exceptions).items(), *terms]:
            if (normalized := normalize_text(phrase)).strip():
                phrases_by_key[_merge_ambiguous_chars(normalized)].append(
                    (normalized, weight)
                )
        for key, phrases in phrases_by_key.items():
            self._automaton.add_word(key, phrases)
        self._automaton.make_automaton()

    def matches(self, text: str | None) -> tuple[str, list[tuple[int, int, float]]]:
        """Return the normalised text and its ``start, end, weight`` matches outside exceptions."""
        normalized, all_matches = normalize_text(text), []
        for last_index, candidates in (
            self._automaton.iter(_merge_ambiguous_chars(normalized))
            if len(self._automaton)
            else ()
        ):
            start, end = last_index + 1 - len(candidates[0][0]), last_index + 1
            weights = [
                weight
                for phrase, weight in candidates
                if _matches_phrase(normalized[start:end], phrase)
            ]
            all_matches += [(start, end, weight) for weight in weights[:1]]
        term_matches, exception_end = [], 0
        for start, end, weight in sorted(
            all_matches, key=lambda hit: (hit[0], hit[2] is not None)
        ):
            if weight is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_matches.append((start, end, weight))
        return normalized, term_matches

    def density(self, text: str | None) -> tuple[float, int]:
        """Return the text's density and match count."""
        normalized, term_matches = self.matches(text)
        n_words = normalized.count(" ") - 1 + self._lexicon.padding_words
        return sum(weight for _, _, weight in term_matches) / max(n_words, 1), len(
            term_matches
        )


def _merge_ambiguous_chars(normalized: str) -> str:
    return normalized.replace("l", "i").replace(_I_OR_L, "i")


def _matches_phrase(text: str, phrase: str) -> bool:
    return all(actual in (expected, _I_OR_L) for actual, expected in zip(text, phrase))
