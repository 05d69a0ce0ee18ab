"""Cheap, noisy labelling functions for toxicity. Each voter flags a text or abstains; its reliability is learnt."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.terms import term_family, find_terms

# Common abusive words by category and language. The ``*`` wildcard matches one or more additional characters.
LEXICONS = {
    "stupidity": "idiot idiot* moron moron* stupid imbecile cretin dumb dimwit halfwit fool clown".split(),
    "contempt": "loser losers pathetic worthless useless scum scum* trash garbage vermin parasite".split(),
    "disgust": "disgusting repulsive revolting vile filthy ugly creep freak".split(),
    "profanity": "fuck fuck* shit shit* asshole bastard bastard* bitch bitch* crap jerk".split(),
    "german": "dummkopf trottel arschloch abschaum versager vollidiot mistkerl scheiße".split(),
    "french": "connard connasse crétin imbécile abruti ordure salaud merde".split(),
    "spanish": "idiota estúpido estúpida imbécil basura gilipollas cabrón mierda".split(),
}

# RE2 patterns for phrases and writing styles associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|so full of) ",
    "threat": r"(?i)\bi(?:'ll| will|'m going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|kill yourself|drop dead|nobody likes you)\b",
    "masked_word": r"[a-zA-Z][*#$%]{2,}[a-zA-Z]",
    "shouting": r"[A-Z]{3,}[ !,]+[A-Z]{3,}[ !,]+[A-Z]{3,}",
    "exclaiming": r"[!?]{3,}",
}

# Voters over all lexicons combined, as (minimum matching words, minimum fraction of the text's words).
_INTENSITY_THRESHOLDS = {"repeated": (2, 0.0), "dense": (2, 0.005)}

_NUM_MINED_LEXICONS = 5


def build_mined_lexicons(terms: Iterable[str]) -> dict[str, list[str]]:
    """Hash-partition mined terms into lexicons. A word and its stems share a lexicon because they match together."""
    lexicons: dict[str, list[str]] = {}
    for term in terms:
        bucket = zlib.crc32(term_family(term).encode()) % _NUM_MINED_LEXICONS
        lexicons.setdefault(f"mined_{bucket}", []).append(term)
    return lexicons


class VoterEnsemble:
    """An ensemble of up to 63 lexicon, pattern and intensity voters."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*lexicons, *patterns, *_INTENSITY_THRESHOLDS]
        if len(self.names) > 63:
            raise ValueError("A ballot has room for 63 voters")
        voter_mask_by_term: dict[str, int] = {}
        for voter_idx, lexicon in enumerate(lexicons.values()):
            for term in lexicon:
                voter_mask_by_term[term] = (
                    voter_mask_by_term.get(term, 0) | 1 << voter_idx
                )
        self.terms = pa.array(list(voter_mask_by_term), pa.string())
        self._voters_of_term = np.array(list(voter_mask_by_term.values()), np.int64)
        self._patterns = dict(enumerate(patterns.values(), len(lexicons)))

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return a bitmask for each text, with one bit set per voter that flags it."""
        matches = find_terms(texts, self.terms)
        vote_masks = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(vote_masks, matches.text, self._voters_of_term[matches.term])
        for voter_idx, pattern in self._patterns.items():
            vote_masks[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= (1 << voter_idx)
        for name, (min_matches, min_fraction) in _INTENSITY_THRESHOLDS.items():
            meets_threshold = matches.matches_per_text >= np.maximum(
                min_matches, min_fraction * matches.words_per_text
            )
            vote_masks[meets_threshold] |= 1 << self.names.index(name)
        return vote_masks
