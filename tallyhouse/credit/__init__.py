"""Credit risk: analysis of historical applications and scoring of uploaded applicant files."""
