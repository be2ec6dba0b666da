"""Readers and writers: landed topic tables, the watch list, the corpus, the serving table and the message topic."""
