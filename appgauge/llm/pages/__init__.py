"""Main-text extraction: HTML parsing (`dom`), node features (`features`), selection (`extraction`)."""
