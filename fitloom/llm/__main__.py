"""Run a corpus job from the command line: ``python -m fitloom.llm JOB --data-dir TABLES --output-dir RESULTS``."""

from fitloom.__main__ import main
from fitloom.llm import (
    clustering,
    conversations,
    filter_audit,
    language_model,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    quality,
    search,
    sentence_pieces,
    sharding,
    url_filter,
)

JOB_MODULES = [
    *(url_filter, quality, filter_audit, line_dedup, near_duplicates),
    *(language_model, search, clustering, conversations),
    *(mixing, sharding, sentence_pieces, packing),
]

if __name__ == "__main__":
    main(modules=JOB_MODULES)
