"""Run a corpus plan from the command line: ``python -m firmlake.llm near_duplicates --tables /data/tables``."""

from firmlake.__main__ import main
from firmlake.llm import plans

PLANS = (
    plans.language_model_scores,
    plans.toxicity_scores,
    plans.personal_data_report,
    plans.document_shards,
    plans.packed_sequences,
    plans.piece_segmentations,
    plans.near_duplicates,
    plans.embedding_neighbours,
)

if __name__ == "__main__":
    main(available={plan.__name__: plan for plan in PLANS})
