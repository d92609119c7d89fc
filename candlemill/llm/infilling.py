"""Fill-in-the-middle (FIM): move the middle of a text to its end so that a model learns to infill.

Split points fall between units, where a unit is a word with its leading whitespace, or the text's
trailing whitespace. The split points and the form are derived from a hash of the document id, so
task retries produce the same rows. No shuffle is required. See Bavarian et al., "Efficient Training
of Language Models to Fill in the Middle", 2022.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.batches import map_batches, iter_text_chunks
from candlemill.llm.columns import doc_id, sanitize_text
from candlemill.llm.flat import Texts
from candlemill.llm.skip_list import SkipList

# Output forms: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"
PREFIX_MARK = "<P>"
SUFFIX_MARK = "<S>"
MIDDLE_MARK = "<M>"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of texts are transformed, `suffix_first_percent` of those as SPM."""

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return `doc_id`, `n_units`, `form`, `prefix_chars`, `middle_chars` and FIM `text` per row.

    Null and empty texts stay plain, as do texts that contain a sentinel token, since those could
    not be restored. Both lengths are null for plain texts. Any of the three parts may be empty, and
    texts are never truncated. Rows with the same id, including null, get the same random draws, so
    duplicate rows stay identical. Other columns are not read. Empty input gives empty output.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{config.seed}:"), doc_id().cast("string")), 256
    )
    draws = [
        F.conv(F.substring(digest, 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)
    ]
    text = F.col("text")
    has_sentinel = (
        text.contains(PREFIX_MARK)
        | text.contains(SUFFIX_MARK)
        | text.contains(MIDDLE_MARK)
    )
    form = (
        F.when((draws[2] % 100 >= config.percent) | (text == "") | has_sentinel, PLAIN)
        .when(draws[3] % 100 < config.suffix_first_percent, SPM)
        .otherwise(PSM)
    )
    draws_df = docs.select(doc_id(), sanitize_text()).withColumns(
        {"form": form, "draws": F.array(draws[:2])}
    )
    split_df = map_batches(
        draws_df,
        lambda batches: map(_find_split_points, iter_text_chunks(batches)),
        "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, text string",
    )
    is_fim = F.col("form") != PLAIN
    lengths = {
        name: F.when(is_fim, F.col(name)) for name in ("prefix_chars", "middle_chars")
    }
    return split_df.withColumns({"text": _format_fim_text(), **lengths})


def restore_text(text: Column, form: Column) -> Column:
    """Reconstruct the original text from the `text` and `form` returned by `fill_in_middle`."""

    def substring_before(col: Column, sentinel: str) -> Column:
        return F.substring_index(col, sentinel, 1)

    def substring_after(col: Column, sentinel: str) -> Column:
        return F.substring_index(col, sentinel, -1)

    context = substring_before(text, MIDDLE_MARK)
    middle = substring_after(text, MIDDLE_MARK)
    prefix = substring_before(substring_after(context, PREFIX_MARK), SUFFIX_MARK)
    suffix = substring_before(substring_after(context, SUFFIX_MARK), PREFIX_MARK)
    return F.when(form == PLAIN, text).otherwise(F.concat(prefix, middle, suffix))


def _format_fim_text() -> Column:
    text = F.col("text")
    n_prefix = F.col("prefix_chars")
    n_middle = F.col("middle_chars")
    prefix = F.concat(F.lit(PREFIX_MARK), F.left(text, n_prefix))
    middle = F.concat(F.lit(MIDDLE_MARK), F.substr(text, n_prefix + 1, n_middle))
    suffix = F.concat(F.lit(SUFFIX_MARK), F.substr(text, n_prefix + n_middle + 1))
    return (
        F.when(F.col("form") == PSM, F.concat(prefix, suffix, middle))
        .when(F.col("form") == SPM, F.concat(suffix, prefix, middle))
        .otherwise(text)
    )


def _find_split_points(rows: pa.RecordBatch) -> dict:
    """Map each row's two draws to unit ranks, then to lengths using one skip list per batch."""
    texts = Texts.of(rows["text"])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[texts.offsets] = is_boundary[texts.words().ends] = True
    boundaries = np.flatnonzero(is_boundary)
    continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
    units = SkipList.of(
        np.diff(boundaries - continuation_bytes.searchsorted(boundaries))
    )

    unit_offsets = boundaries.searchsorted(texts.offsets)
    n_units = np.diff(unit_offsets)
    draws = rows["draws"].flatten().to_numpy().reshape(-1, 2)
    split_points = np.sort(draws.T % (n_units + 1), axis=0)
    ranks = unit_offsets[:-1] + np.vstack([np.zeros_like(n_units), split_points])
    n_prefix, n_middle = np.diff(
        units.code_points_before(ranks.ravel()).reshape(3, -1), axis=0
    )
    new_columns = {
        "n_units": n_units,
        "prefix_chars": n_prefix,
        "middle_chars": n_middle,
    }
    return dict(zip(rows.schema.names, rows.columns)) | new_columns
