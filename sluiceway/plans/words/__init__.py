"""Jobs on a corpus of documents: word counts, indexes and autocomplete."""
