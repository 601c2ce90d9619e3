"""Readers and writers: raw landed tables, the zone dimension, Bronze, Silver, marts, CSV."""
