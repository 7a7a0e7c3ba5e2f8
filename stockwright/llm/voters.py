"""Labeling functions for toxicity. Each one fires or abstains, and the label model learns how to weight its votes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.terms import Terms

# The label model is fitted in memory on one count per vote combination. This limit bounds the number of combinations.
MAX_LABELING_FUNCTIONS = 20

# Common English terms by category. The last category is evidence against toxicity.
LEXICONS = {
    "stupidity": "idiot idiot* moron moron* imbec* stupi* dumb dumba* dimwi* creti* halfw* fool fools".split(),
    "contempt": "loser loser* pathetic worthless useless clown clown* freak jerk coward".split(),
    "disgust": "scum scumb* trash garbage filth filth* vermin disgu* vile repul*".split(),
    "profanity": "fuck fucki* fucke* shit shitt* bullshit bitch bitch* assho* basta* cunt".split(),
    "violence": "kill murder strangle lynch stab behea* exterminate".split(),
    "hatred": "hate despise loathe subhu* degenerate parasites".split(),
    "courtesy": "please thanks thank grateful appreciate sorry kindly".split(),
}

# RE2 patterns for abusive language.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|stupid|ugly|pig)",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|go die|kill yourself|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy|find) you\b",
    "masked_swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|m0r[o0]n)",
    "shouting": r"[A-Z]{3,}(?: [A-Z]{2,}){2,}!",
}


@dataclass(frozen=True)
class LabelingFunctions:
    """A pattern fires if it matches anywhere in a text, and a lexicon fires if the text contains any of its terms.

    A lexicon may also map terms to weights. It then fires if the weights of the matched terms sum to at least 1.
    """

    lexicons: Mapping[str, Sequence[str] | Mapping[str, float]]
    patterns: Mapping[str, str]

    def __post_init__(self):
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"There can be at most {MAX_LABELING_FUNCTIONS} voters; join related lexicons or patterns."
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    def votes(self, texts: pa.Array, all_terms: Terms | None = None) -> np.ndarray:
        """Return a bitmask per text, with bit n set if the n-th labeling function fires.

        Pass precomputed ``all_terms`` to avoid tokenizing the texts again.
        """
        lexicon_terms = sorted(
            {term for lexicon in self.lexicons.values() for term in lexicon}
        )
        vocabulary = pa.array(lexicon_terms, pa.string())
        terms = (
            all_terms.among(vocabulary) if all_terms else Terms.of(texts, vocabulary)
        )
        votes = np.zeros(len(texts), np.int64)
        for bit, lexicon in enumerate(self.lexicons.values()):
            weight_by_term = (
                lexicon if isinstance(lexicon, Mapping) else dict.fromkeys(lexicon, 1.0)
            )
            weights = np.array(
                [weight_by_term.get(term, 0.0) for term in lexicon_terms]
            )
            votes[np.bincount(terms.texts, weights[terms.ids], len(texts)) >= 1] |= (
                1 << bit
            )
        for bit, pattern in enumerate(self.patterns.values(), len(self.lexicons)):
            votes[pc.match_substring_regex(texts, pattern).to_numpy(False)] |= 1 << bit
        return votes
