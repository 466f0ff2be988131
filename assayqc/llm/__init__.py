"""Training-data preparation: near-duplicates, decontamination, quality, licences, token files, archives, languages."""
