"""Language identification using a recurrent network that classifies every byte of a document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import gru
from roadpulse.llm.batches import with_arrow_columns, text_bytes
from roadpulse.llm.texts import Texts
from roadpulse.llm.training import Weights, bounded_sample, extract_excerpt

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_EXCERPT_CHARS = 512
_WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, with `languages` ordered by the network's class index."""

    languages: tuple[str, ...]
    weights: Weights

    def predict(self, values: pa.Array) -> tuple[list, list, list]:
        """Return each text's predicted language, its mean probability and byte share by language."""
        texts = Texts.of(values)
        results = [(UNDETERMINED, 0.0, [])] * len(texts)
        if self.languages:
            probabilities, shares = self._pool(texts)
            for row, text in enumerate(texts):
                if _LETTER.search(text.decode(errors="replace")):
                    best_idx = probabilities[row].argmax()
                    lang_shares = [
                        (self.languages[i], shares[row, i])
                        for i in shares[row].nonzero()[0]
                    ]
                    results[row] = (
                        self.languages[best_idx],
                        min(probabilities[row, best_idx], 1.0),
                        lang_shares,
                    )
        return tuple(map(list, zip(*results, strict=True)))

    def _pool(self, texts: Texts) -> np.ndarray:
        """Pool byte-level predictions into a mean probability and byte share per text and language."""
        lengths = np.diff(texts.offsets)
        window_counts = -(-lengths // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        window_indices = (
            np.arange(len(text_indices))
            - (np.cumsum(window_counts) - window_counts)[text_indices]
        )
        starts = texts.offsets[text_indices] + window_indices * _WINDOW_BYTES
        ends = texts.offsets[text_indices + 1]
        totals = np.zeros((2, len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = gru.extract_windows(
                texts.data, starts[batch], ends[batch], _WINDOW_BYTES
            )
            probabilities = gru.predict_probabilities(self.weights, windows)
            label_mask = (probabilities == probabilities.max(axis=0)) & (
                windows != gru.PADDING
            )
            for total, byte_scores in zip(
                totals, (probabilities, label_mask), strict=True
            ):
                np.add.at(
                    total, text_indices[batch], byte_scores.sum(axis=1).T.astype(float)
                )
        return totals / np.maximum(lengths, 1)[:, None]


def train_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    max_languages: int = 256,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, skipping rows where either is null or empty.

    Training uses a 512-character excerpt at an arbitrary offset in each of up to `max_documents`
    rows, sampled equally from the `max_languages` most frequent languages. With no usable rows, the
    model is empty. `hidden_size` is the state size per direction; increase it for many languages.
    """
    labelled_df = docs.selectExpr(
        "doc_id", "string(text) AS text", "string(lang) AS lang"
    )
    labelled_df = labelled_df.filter("lang != '' AND text != ''")
    lang_counts_df = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    lang_counts = dict(lang_counts_df.limit(max_languages).collect())
    if not lang_counts:
        return LanguageModel((), {})
    class_size = F.map_from_arrays(
        F.lit(list(lang_counts)), F.lit(list(lang_counts.values()))
    )[F.col("lang")]
    sample_fraction = max_documents / len(lang_counts) / class_size
    columns = [F.col("lang"), extract_excerpt(_EXCERPT_CHARS)]
    sample = bounded_sample(
        labelled_df, F.col("doc_id"), columns, max_documents, sample_fraction
    )
    if not sample:
        return LanguageModel((), {})
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    weights = gru.train(
        Texts.of([row.text for row in sample]), labels, hidden_size, steps, seed
    )
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_shares` to each row, based only on its full `text`.

    The bidirectional network processes text of any length in consecutive 128-byte windows and
    outputs language probabilities for each byte. `lang_pred` is the language with the highest mean
    probability (ties are broken alphabetically), and `score` is that mean. `lang_shares` maps each
    language to the fraction of bytes assigned to it, which helps detect mixed-language documents.
    The result is `und` with score 0 if the text is null or has no letters, or if the model is empty.
    Existing output columns are overwritten, and duplicate rows get identical results.
    """
    output_schema = "lang_pred STRING, score DOUBLE, lang_shares MAP<STRING, DOUBLE>"
    return with_arrow_columns(
        docs, [text_bytes()], output_schema, lambda: model.predict
    )
