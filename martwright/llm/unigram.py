"""Word unigram model with add-one (Laplace) smoothing, a baseline for other language models.

Text is ASCII-lowercased and split on ASCII whitespace. An end-of-text token is appended to every
text, so an empty text has exactly one token.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.additive import AdditiveModel, count_units
from martwright.sources.scratch import materialize


def fit_unigram(docs: DataFrame, is_training: Column) -> tuple[AdditiveModel, int]:
    """Fit a unigram model for scoring ``docs`` and return it with the training token count.

    All out-of-vocabulary words are treated as a single additional vocabulary entry.
    """
    counts = materialize(count_units(docs, is_training, word_tokens, "string"))
    num_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 0)
    ).first()
    probability = (F.col("count") + 1) / (num_tokens + vocab_size + 1)
    log_probs = counts.withColumn("log10_probability", F.log10(probability))
    return AdditiveModel(word_tokens, log_probs), num_tokens


def word_tokens(texts: pa.Array) -> pa.ListArray:
    """Split each text into words, appending a space to produce an empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
