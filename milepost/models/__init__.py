"""Machine learning and statistical models of vehicles and traffic."""
