"""The sixteen models: four bronze views, four silver tables, their join and seven gold marts."""
