"""Ranking by a chat model: exports, prompts, requests, and reply parsing and validation."""
