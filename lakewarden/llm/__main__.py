"""The command line: ``python -m lakewarden.llm <job> --data-dir ...``."""

from lakewarden.cli import run_selected_job
from lakewarden.llm import jobs

JOBS = (
    jobs.token_counts,
    jobs.document_languages,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.text_duplicates,
    jobs.embedding_duplicates,
    jobs.embedding_neighbours,
    jobs.source_mixture,
    jobs.packed_documents,
)

if __name__ == "__main__":
    run_selected_job({job.__name__: job for job in JOBS})
