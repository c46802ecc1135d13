"""inkwell: document ingest, enrichment and reporting as Spark jobs.

Files dropped into watched folders become six-field document records with
extracted text; records travel as JSON frames; a language model labels each
document with a category, a short summary and a reliability score; the
enriched rows land in an index table that dashboard reports aggregate.

Every stage is a DataFrame transform, so the same code serves batch jobs and
Structured Streaming queries.
"""

__version__ = "0.1.0"
