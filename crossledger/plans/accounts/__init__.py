"""Jobs that build, publish and analyse the remittance, investment-income and aid accounts."""
