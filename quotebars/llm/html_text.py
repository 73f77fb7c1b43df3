"""Extract the main text of web pages by classifying blocks with a conditional random field."""

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotebars.llm.crf import Chain, ChainModel, fit_chain_model
from quotebars.llm.html_blocks import block_features, extract_leaf_blocks, step_kinds
from quotebars.llm.html_layouts import generate_synthetic_pages
from quotebars.llm.tables import training_sample
from quotebars.llm.text import apply_text_udf

MAX_TRAINING_PAGES = 200
SYNTHETIC_PAGE_COUNT = 400
# Training pages are split into chains of `BLOCKS_PER_CHAIN` blocks; at most `MAX_TRAINING_CHAINS` are used for fitting.
BLOCKS_PER_CHAIN = 64
MAX_TRAINING_CHAINS = 2_000

_CHAINS_SCHEMA = (
    "array<struct<features array<array<string>>, steps array<int>, labels array<int>>>"
)


def extract_main_text(pages_df: DataFrame, model: ChainModel) -> DataFrame:
    """Replace the `html` column with `text`: the blocks that Viterbi decoding labels as main content, one per line.

    Pages are parsed in full, even if long or malformed. Null html, or a page without main text, yields an empty string.
    Rows are processed independently, with no deduplication or shuffle. An existing `text` column is overwritten.
    """

    def extract_page_text(html: str) -> str:
        blocks = extract_leaf_blocks(html)
        labels = model.viterbi(block_features(blocks), step_kinds(blocks))
        return "\n".join(block.text for block in compress(blocks, labels))

    return pages_df.withColumn(
        "text", apply_text_udf(extract_page_text, "string", "html")
    ).drop("html")


def fit_extractor(
    labelled_df: DataFrame, max_chains: int = MAX_TRAINING_CHAINS
) -> ChainModel:
    """Fit a model to `labelled_df(html, main_text)`. A block is main content if it equals a line of `main_text`."""

    def build_chains(html_batch: pa.Array, main_text_batch: pa.Array) -> pa.Array:
        pairs = zip(html_batch.to_pylist(), main_text_batch.to_pylist(), strict=True)
        return pa.array(
            [
                [
                    chain._asdict()
                    for chain in _build_training_chains(html or "", text or "")
                ]
                for html, text in pairs
            ]
        )

    chains_df = labelled_df.select(
        F.inline_outer(F.arrow_udf(build_chains, _CHAINS_SCHEMA)("html", "main_text"))
    ).dropna()
    sample = (
        chains_df.orderBy(F.xxhash64(*chains_df.columns))
        .limit(max_chains)
        .toArrow()
        .to_pylist()
    )
    if not sample:
        raise ValueError("the labelled pages hold no text")
    return fit_chain_model([Chain(**chain) for chain in sample], step_kinds=2)


def build_weakly_labelled_pages(
    pages_df: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    starters: int = SYNTHETIC_PAGE_COUNT,
) -> DataFrame:
    """Build training data for an unlabelled crawl from `starters` synthetic pages and up to `max_pages` crawled pages.

    A crawled page is labelled from its markup if most of its text is inside an article element and outside boilerplate.
    """
    sample_df = training_sample(pages_df.select("html"), F.col("html"), max_pages)
    labelled_df = sample_df.withColumn(
        "main_text", apply_text_udf(_main_text_from_markup, "string", "html")
    ).dropna()
    synthetic_table = pa.Table.from_pylist(
        [
            {"html": html, "main_text": text}
            for html, text in generate_synthetic_pages(starters)
        ]
    )
    return (
        labelled_df.union(pages_df.sparkSession.createDataFrame(synthetic_table))
        if starters
        else labelled_df
    )


def _main_text_from_markup(html: str) -> str | None:
    blocks = extract_leaf_blocks(html)
    main_lines = [
        block.text
        for block in blocks
        if "article" in block.element.zones
        and (not block.furniture or block.element.tag == "h1")
    ]
    return (
        "\n".join(main_lines)
        if 2 * sum(map(len, main_lines)) > sum(len(block.text) for block in blocks)
        else None
    )


def _build_training_chains(html: str, main_text: str) -> list[Chain]:
    blocks = extract_leaf_blocks(html)
    main_lines = set(main_text.split("\n"))
    features = [sorted(names) for names in block_features(blocks)]
    steps = step_kinds(blocks)
    labels = [int(block.text in main_lines) for block in blocks]
    return [
        Chain(
            features[i : i + BLOCKS_PER_CHAIN],
            steps[i : i + BLOCKS_PER_CHAIN - 1],
            labels[i : i + BLOCKS_PER_CHAIN],
        )
        for i in range(0, len(blocks), BLOCKS_PER_CHAIN)
    ]
