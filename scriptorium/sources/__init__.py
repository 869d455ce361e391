"""Readers and writers of catalogue tables, sheets, records and image stores."""
