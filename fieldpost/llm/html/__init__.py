"""Extract the main text of web pages with a graphical model over their DOM trees."""

from fieldpost.llm.html.extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from fieldpost.llm.html.layouts import labelled_layouts

__all__ = ["extract_main_text", "fit_extractor", "label_by_markup", "labelled_layouts"]
