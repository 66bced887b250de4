"""Text preparation as native column expressions.

Content becomes lemma bigrams in five steps, all inside the JVM:

1. tokens: maximal runs of characters other than space, tab, line feed,
   carriage return and form feed (a no-break space belongs to a token);
2. normalized: every character that is not a Unicode letter is deleted, case
   kept, empty tokens dropped ('low-cost' -> 'lowcost', '2026' disappears);
3. clean: tokens whose lower-case form is an English stop word are dropped;
4. lemmas: tokens equal (case-sensitively) to a dictionary form are replaced
   by its lemma;
5. bigrams: adjacent tokens joined by one space, repeats kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"
NON_LETTER = r"\P{L}"
SEARCH_TERM = r"[\p{L}\p{N}]+"


def default_stop_words() -> list[str]:
    """Spark's default English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return StopWordsRemover.loadDefaultStopWords("english")


def tokenize(text: Column) -> Column:
    """White-space separated tokens; null text gives null, blank text []."""
    return F.regexp_extract_all(text, F.lit(WHITESPACE_TOKEN), 0)


def normalize(tokens: Column) -> Column:
    """Delete non-letters from each token, keep case, drop empty tokens."""
    stripped = F.transform(tokens, lambda t: F.regexp_replace(t, NON_LETTER, ""))
    return F.filter(stripped, lambda t: t != "")


def remove_stop_words(tokens: Column, stop_words: Iterable[str] | None = None) -> Column:
    """Drop tokens whose lower-case form is a stop word; kept tokens keep case.

    The word list becomes a hash-set membership test (``isin`` over a long
    literal list is rewritten to ``InSet``).
    """
    words = sorted(set(w.lower() for w in (stop_words if stop_words is not None else default_stop_words())))
    return F.filter(tokens, lambda t: ~F.lower(t).isin(words))


def lemma_map(forms: Mapping[str, str]) -> Column:
    """A literal map from inflected form to lemma."""
    keys = list(forms.keys())
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]).cast("array<string>"),
        F.array(*[F.lit(forms[k]) for k in keys]).cast("array<string>"),
    )


class LemmaLookup:
    """Case-sensitive form -> lemma lookup for a bounded dictionary.

    A hash-set test (``isin`` becomes ``InSet``) passes only dictionary forms;
    those are looked up in a small literal map chosen by the token's length,
    so no token scans the whole dictionary.
    """

    def __init__(self, forms: Mapping[str, str]):
        self.forms = dict(forms)
        by_len: dict[int, dict[str, str]] = {}
        for k, v in self.forms.items():
            by_len.setdefault(len(k), {})[k] = v
        self.by_len = by_len

    def __call__(self, token: Column) -> Column:
        if not self.forms:
            return token
        n = F.length(token)
        found = None
        for size, part in sorted(self.by_len.items()):
            hit = F.try_element_at(lemma_map(part), token)
            found = F.when(n == size, hit) if found is None else found.when(n == size, hit)
        return F.when(token.isin(list(self.forms)), found.otherwise(token)).otherwise(token)


def lemmatize(tokens: Column, lemmas: "Column | LemmaLookup") -> Column:
    """Replace each token found (case-sensitively) in the dictionary.

    ``lemmas`` is a ``LemmaLookup`` or a literal form -> lemma map column.
    """
    if isinstance(lemmas, LemmaLookup):
        return F.transform(tokens, lambda t: F.coalesce(lemmas(t), t))
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(lemmas, t), t))


def bigrams(tokens: Column) -> Column:
    """Adjacent tokens joined by a space; fewer than two tokens give [].

    ``tokens`` is read once per element, so pass a column reference, not a
    computed expression (``with_bigrams`` stages it for you).
    """
    paired = F.transform(tokens, lambda t, i: F.concat(F.get(tokens, i - 1), F.lit(" "), t))
    return F.filter(paired, lambda b: b.isNotNull())


def join_terms(terms: Column) -> Column:
    """A term list as one ', '-separated string; null or [] gives ''."""
    return F.coalesce(F.concat_ws(", ", terms), F.lit(""))


def clean_tokens(text: Column, stop_words: Iterable[str] | None = None) -> Column:
    """Steps 1 to 3: tokens, letters only, stop words removed."""
    return remove_stop_words(normalize(tokenize(text)), stop_words)


def lemma_tokens(text: Column, lemmas: "Column | LemmaLookup | None", stop_words: Iterable[str] | None = None) -> Column:
    """Steps 1 to 4: lemmatized clean tokens of a text."""
    tokens = clean_tokens(text, stop_words)
    return lemmatize(tokens, lemmas) if lemmas is not None else tokens


def search_terms(text: Column) -> Column:
    """Search terms: maximal runs of letters and digits of the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(SEARCH_TERM), 0)
