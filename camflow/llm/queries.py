"""Ready-made jobs over the document tables: each takes ``(spark, folder)``."""

from camflow.llm.byte_dedup import documents_without_repeated_bytes
from camflow.llm.decontamination import leaked_test_items
from camflow.llm.exact_dedup import DUPLICATE_DOCUMENTS_SQL, duplicate_documents
from camflow.llm.line_dedup import DOCUMENTS_WITHOUT_REPEATED_LINES_SQL, documents_without_repeated_lines
from camflow.llm.mixing import mixed_documents
from camflow.llm.near_duplicates import near_duplicate_documents
from camflow.llm.personal_data import documents_personal_data
from camflow.llm.phrase_dedup import documents_without_repeated_phrases
from camflow.llm.piece_encoding import encoded_documents
from camflow.llm.quality import document_quality
from camflow.llm.url_filters import PAGE_RULES_SQL, page_verdicts

__all__ = [
    "DOCUMENTS_WITHOUT_REPEATED_LINES_SQL", "DUPLICATE_DOCUMENTS_SQL", "PAGE_RULES_SQL", "document_quality",
    "documents_personal_data", "documents_without_repeated_bytes", "documents_without_repeated_lines", "documents_without_repeated_phrases", "duplicate_documents", "encoded_documents",
    "leaked_test_items", "mixed_documents", "near_duplicate_documents", "page_verdicts",
]
