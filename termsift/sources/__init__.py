"""Readers and writers: file listings and their lines, stored output records, text export."""
