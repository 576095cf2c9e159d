"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton accepts exactly the substrings of a language's sample text. Each document is
greedily split into the longest phrases that the automaton accepts. Fewer phrases mean lower
cross-entropy, so the language with the lowest encoding cost is predicted.
"""

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import chunk_texts, lengths_to_offsets, offsets_to_run_ids
from tickloom.llm.corpus import broadcast_model, hash_to_uniform

UNDETERMINED = "und"

# Parsing is vectorized over segments of STRETCH symbols, each after a warm-up of _RUN_UP symbols.
STRETCH, _RUN_UP = 256, 64

_PADDING, _GAP, _UNKNOWN_LETTER, _FIRST_LETTER = range(4)
_MAX_COLUMNS = 64
_PASSAGE_CHARS = 200


class SuffixAutomaton:
    """Automaton that accepts the substrings of a symbol sequence.

    Letters outside the 61 most frequent share columns with other letters, which bounds the size of
    the transition table for scripts with thousands of letters.
    """

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        letters = [
            symbol
            for symbol, _ in Counter(symbols[symbols > _GAP].tolist()).most_common()
        ]
        n_letter_columns = min(len(letters), _MAX_COLUMNS - _FIRST_LETTER)
        self._width = _FIRST_LETTER + n_letter_columns
        self._column = np.minimum(np.arange(n_symbols), _UNKNOWN_LETTER).astype(
            np.uint8
        )
        self._column[letters] = (
            _FIRST_LETTER + np.arange(len(letters)) % n_letter_columns
        )
        transitions = _build_transitions(self._column[symbols].tolist())
        edges = [
            (state, *transition)
            for state, outgoing in enumerate(transitions)
            for transition in outgoing.items()
        ]
        self._n_states = len(transitions)
        self._edges = np.array(edges, np.int32)
        # A phrase is encoded as its offset in the sample plus the next letter.
        self.nats_per_phrase = math.log(len(symbols) * _MAX_COLUMNS / 2)

    @cached_property
    def _table(self) -> np.ndarray:
        """Flattened transition table mapping each state and column to the next state's row offset.

        The first rows represent a new phrase starting with the corresponding symbol, and missing
        transitions lead to one of them. The last row is the state outside any phrase.
        """
        width = self._width
        table = np.tile(
            np.arange(width, dtype=np.int32), (width + self._n_states + 1, 1)
        )
        state, column, target = self._edges.T
        table[width + state, column] = width + target
        table[:, _PADDING] = len(table) - 1
        table[column[state == 0]] = table[width + target[state == 0]]
        table *= width
        return table.ravel()

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each column, treating columns as consecutive segments.

        The last segment must end in padding. Parses from different start positions converge
        quickly, so the warm-up almost always finds a segment's start state. When it does not, as
        with periodic text, the segment is reparsed.
        """
        initial_states = np.full(
            segments.shape[1], len(self._table) - self._width, np.int32
        )
        _, estimated_end_states = self._parse_all(segments[-_RUN_UP:], initial_states)
        start_states = np.roll(estimated_end_states, 1)
        n_phrases, end_states = self._parse_all(segments, start_states)
        for idx in np.flatnonzero(start_states != np.roll(end_states, 1)):
            while idx < len(start_states) and start_states[idx] != end_states[idx - 1]:
                start_states[idx] = end_states[idx - 1]
                n_phrases[idx], end_states[idx] = self._parse_one(
                    segments[:, idx], int(start_states[idx])
                )
                idx += 1
        return n_phrases

    def _parse_all(
        self, segments: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_phrases = np.zeros(len(state), np.int16)
        for symbols in segments:
            state = self._table.take(state + self._column.take(symbols))
            n_phrases += state < self._width**2
        return n_phrases, state

    def _parse_one(self, symbols: np.ndarray, state: int) -> tuple[int, int]:
        table = memoryview(self._table)
        phrase_start_limit = self._width**2
        n_phrases = 0
        for column in self._column[symbols].tolist():
            state = table[state + column]
            n_phrases += state < phrase_start_limit
        return n_phrases, state


class LanguageModel:
    """Classifier with one suffix automaton per language. Samples without letters are skipped."""

    def __init__(self, samples: Mapping[str, str]):
        letter_counts = Counter(
            char.lower() for text in samples.values() for char in text if char.isalpha()
        )
        alphabet = sorted(letter for letter, _ in letter_counts.most_common(60_000))
        letter_to_symbol = {
            letter: symbol for symbol, letter in enumerate(alphabet, _FIRST_LETTER)
        }
        self._symbol = np.full(sys.maxunicode + 1, _GAP, np.uint16)
        for letter in filter(str.isalpha, map(chr, range(sys.maxunicode + 1))):
            self._symbol[ord(letter)] = letter_to_symbol.get(
                letter.lower(), _UNKNOWN_LETTER
            )
        encoded_samples = {
            language: self._spell(text) for language, text in sorted(samples.items())
        }
        self.automata = {
            language: SuffixAutomaton(symbols, _FIRST_LETTER + len(alphabet))
            for language, symbols in encoded_samples.items()
            if len(symbols)
        }

    def count_phrases(self, texts: list[str | None]) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        encoded_texts = [self._spell(text or "") for text in texts]
        offsets = lengths_to_offsets(
            [len(symbols) // STRETCH + 1 for symbols in encoded_texts]
        )
        padded = np.full(offsets[-1] * STRETCH, _PADDING, np.uint16)
        for start, symbols in zip(offsets * STRETCH, encoded_texts):
            padded[start : start + len(symbols)] = symbols
        segments = np.ascontiguousarray(padded.reshape(-1, STRETCH).T)
        text_ids = offsets_to_run_ids(offsets)
        counts = (
            automaton.count_phrases(segments) for automaton in self.automata.values()
        )
        return np.column_stack([np.bincount(text_ids, n, len(texts)) for n in counts])

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and its score for each text.

        The score is a softmax in which each extra phrase makes a language e times less likely.
        """
        labels = pa.array([*self.automata, UNDETERMINED])
        label_idx = np.full(len(texts), len(self.automata))
        score = np.zeros(len(texts))
        phrase_costs = np.array(
            [automaton.nats_per_phrase for automaton in self.automata.values()]
        )
        for chunk in chunk_texts(texts) if self.automata else ():
            cost = (
                self.count_phrases(texts[chunk].to_pylist())
                * phrase_costs
                / phrase_costs.mean()
            )
            min_cost = cost.min(axis=1)
            label_idx[chunk] = np.where(
                min_cost > 0, cost.argmin(axis=1), label_idx[chunk]
            )
            score[chunk] = (min_cost > 0) / np.exp(min_cost[:, None] - cost).sum(axis=1)
        return pa.StructArray.from_arrays(
            [labels.take(label_idx), score], ["lang_pred", "score"]
        )

    def _spell(self, text: str) -> np.ndarray:
        """Encode lowercased letters as symbols, collapsing each non-letter run to one separator.

        Return an empty array if the text has no letters.
        """
        symbols = self._symbol.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        )
        is_letter = symbols != _GAP
        symbols = symbols[np.append(True, is_letter[1:] | is_letter[:-1])]
        return symbols if len(symbols) > 1 else symbols[:0]


def fit_language_model(
    docs: DataFrame, chars_per_language: int = 100_000, max_chars: int = 1_000_000
) -> LanguageModel:
    """Fit a model on passages sampled uniformly from distinct texts with a non-null ``lang``.

    Samples at most ``chars_per_language`` characters per language and ``max_chars`` in total.
    """
    labelled_docs = docs.where(
        F.col("lang").isNotNull() & (F.col("text") != "")
    ).select(
        F.col("lang").cast("string"),
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.ceil(F.length("text") / _PASSAGE_CHARS).cast("int").alias("n_passages"),
    )
    max_passages = max_chars // _PASSAGE_CHARS
    passage_counts = (
        labelled_docs.drop("text").distinct().groupBy("lang").agg(F.sum("n_passages"))
    )
    count_rows = passage_counts.take(max_passages + 1)
    if len(count_rows) > max_passages:
        raise ValueError(f"max_chars leaves room for {max_passages} languages only")
    quota = max(
        min(
            chars_per_language // _PASSAGE_CHARS,
            max_passages // max(len(count_rows), 1),
        ),
        1,
    )

    # The "turn" column approximates a passage's rank in a random ordering within its language.
    count_lookup = docs.sparkSession.createDataFrame(
        count_rows, "lang string, supply long"
    )
    passage = F.substring("text", F.col("number") * _PASSAGE_CHARS + 1, _PASSAGE_CHARS)
    sampled_rows = (
        labelled_docs.join(F.broadcast(count_lookup), "lang")
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.col("n_passages") - 1)))
        .withColumn("turn", hash_to_uniform("text_hash", "number") * F.col("supply"))
        .where(F.col("turn") < 1.2 * quota + 20)
        .groupBy("lang", passage.alias("passage"))
        .agg(F.min("turn").alias("turn"))
        .orderBy("turn", "lang", "passage")
        .take((2 * quota + 40) * len(count_rows))
    )
    passages_by_lang = defaultdict(list)
    for row in sampled_rows:
        passages_by_lang[row.lang].append(row.passage)
    return LanguageModel(
        {
            lang: " ".join(passages[:quota])
            for lang, passages in passages_by_lang.items()
        }
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row of ``docs``, based on its full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties are broken by language name. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input gives an empty result.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.predict(texts)

    return docs.select("doc_id", predict("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


def _build_transitions(symbols: list[int]) -> list[dict[int, int]]:
    """Build each state's transitions using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_link = [-1]
    length = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_link.append(0)
        length.append(length[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_link[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            suffix_link[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_link.append(suffix_link[target])
        length.append(length[state] + 1)
        suffix_link[target] = suffix_link[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_link[state]
    return transitions
