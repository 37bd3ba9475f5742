"""Reusable DataFrame operators: exact rank selection and profiles, histograms, per-member
attribution, rankings, gap sessions, connected components and sketches."""
