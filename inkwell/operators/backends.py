"""PDF and OCR adapters for :func:`inkwell.operators.extract.render_pages`.

The adapter is built inside each task, so its libraries (PyMuPDF for PDFs,
Tesseract through pytesseract and Pillow for OCR) must be installed on the
executors. They are imported lazily; a missing library raises at once rather
than letting a job run without real extraction.
"""

from __future__ import annotations

import io
from collections.abc import Iterator


class PdfOcrBackend:
    """Text layers with PyMuPDF, OCR with Tesseract.

    ``ocr_image`` reads one frame, as a single OCR pass per image; PDF pages are
    rendered to RGB and read one by one, in page order.
    """

    def __init__(self, ocr_language: str | None = None):
        try:
            import fitz
            import pytesseract
            from PIL import Image
        except ImportError as exc:
            raise ImportError("PdfOcrBackend needs PyMuPDF, pytesseract and Pillow on the executors") from exc
        self._fitz, self._tesseract, self._image = fitz, pytesseract, Image
        self._lang = ocr_language

    def _ocr(self, image) -> str:
        if self._lang:
            return self._tesseract.image_to_string(image, lang=self._lang)
        return self._tesseract.image_to_string(image)

    def ocr_image(self, data: bytes) -> str:
        return self._ocr(self._image.open(io.BytesIO(data)))

    def pdf_text_layers(self, data: bytes) -> list[str]:
        with self._fitz.open(stream=data, filetype="pdf") as doc:
            return [page.get_text() for page in doc]

    def pdf_page_ocr(self, data: bytes) -> list[str]:
        with self._fitz.open(stream=data, filetype="pdf") as doc:
            return [self._ocr(self._image.open(io.BytesIO(page.get_pixmap().tobytes("png"))).convert("RGB"))
                    for page in doc]

    def split_pdf(self, data: bytes, pages: int) -> Iterator[bytes]:
        """The PDF as PDFs of ``pages`` pages each, in order."""
        with self._fitz.open(stream=data, filetype="pdf") as doc:
            for first in range(0, doc.page_count, pages):
                with self._fitz.open() as part:
                    part.insert_pdf(doc, from_page=first, to_page=min(first + pages, doc.page_count) - 1)
                    yield part.tobytes()
