"""Readers and writers: input tables, trip files, the CSV lookup and the queue log."""
