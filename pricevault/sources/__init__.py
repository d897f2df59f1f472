"""Readers and writers: stored tables, the listing-page feed, the CSV archive and JDBC."""
