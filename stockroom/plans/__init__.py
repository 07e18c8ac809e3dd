"""The warehouse's models, reports, audits and load jobs, as DataFrame plans."""
