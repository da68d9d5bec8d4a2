"""Readers for the call topic, the call archive, the code lookup and
streaming progress records."""
