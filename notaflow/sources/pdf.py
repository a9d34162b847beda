"""Page texts of PDF files, for the page decoder hook of ``operators.pages``.

Pass ``pdf_pages`` as the ``decoder`` of the extraction jobs when the stored
files are real PDFs. It needs the ``pdfplumber`` package on the executors;
without it every file fails alone with the import error as its reason.
"""

from __future__ import annotations


def pdf_pages(content: bytes) -> list:
    """Text of each page in order, with pdfplumber's default layout; None for a page that cannot be read.

    A file that cannot be opened raises, which fails that file alone.
    """
    import io

    import pdfplumber

    pages = []
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        for page in pdf.pages:
            try:
                pages.append(page.extract_text() or "")
            except Exception:  # an unreadable page is skipped like an empty one
                pages.append(None)
    return pages
