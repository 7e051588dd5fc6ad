"""Readers and writers: sales exports, nested archives and the message log."""
