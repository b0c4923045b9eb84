from fxspark.cli import main

main()
